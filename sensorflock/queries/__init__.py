"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that need to write data use a new directory in the cluster's shared scratch space.
"""
