"""Spark-native analytics over wiki revision histories.

The package loads XML history dumps into Parquet, selects and labels a cohort of
pages from knowledge-graph tables, checks coverage and data quality, finds
reverted edits from recurring content hashes, and reports on those reverts by
party, page, time and editor. Every job is a DataFrame plan built from Spark
built-ins, so Catalyst prunes, pushes down and picks the join strategy.
"""

__version__ = "0.1.0"
