"""Data-processing operators: each takes and returns Spark DataFrames."""
