"""Predefined jobs. Each takes a SparkSession and the directory of raw Parquet tables, and returns a DataFrame."""
