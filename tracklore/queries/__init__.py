"""Predefined queries. Each takes a SparkSession and a folder containing the source tables.

Queries that write data use a scratch folder, which is deleted when the application ends.
To persist their output, call the underlying job with your own target.
"""
