"""Batch jobs for the movie warehouse.

Each job takes a SparkSession and an input table directory and returns a DataFrame. Jobs that write
also take an ``output`` location, which defaults to a new path under the shared directory.
"""
