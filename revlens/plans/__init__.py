"""Jobs: each takes a SparkSession and the folder holding the tables, and returns a DataFrame.

The module-level ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""
