"""DataFrame -> DataFrame operators: phrases, word counts, the model, lookups, top-k."""
