"""Analytics pipelines, one package per subject area.

In each package, `jobs` contains the entry points, which read the raw tables and write the results.
The other modules contain the DataFrame transformations, and `sql` provides equivalent DuckDB
reference queries for the tests.
"""
