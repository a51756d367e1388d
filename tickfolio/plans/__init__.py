"""Predefined queries that each take a SparkSession and a data directory and return a DataFrame.

Plans never write to the data directory. Those that load or modify tables do so in a sandbox
under the shared work directory and return the result.

Each plan module has a matching ``*_sql`` module with equivalent DuckDB reference queries. The
tests compare their results.
"""
