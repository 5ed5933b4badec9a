"""The jobs: each a function of (spark, data folder, ...) returning a DataFrame."""
