"""wordloom: phrase statistics and next-word prediction on Spark.

The library counts words and one- to five-word phrases of large text corpora,
reports the most frequent ones, builds a pruned next-word probability model and
answers whole tables of autocomplete terms from that model.  Every operator is a
DataFrame -> DataFrame function over Spark's built-in expressions, so Catalyst
plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
