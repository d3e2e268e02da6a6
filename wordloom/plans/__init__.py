"""End-to-end jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds one parquet file per table (``corpus_lines.parquet`` and so
on).  Jobs that write results put them in a fresh folder below the shared work
folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""
