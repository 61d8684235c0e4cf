"""tallyframe: Spark jobs for cumulative time series reported by location.

Dated wide CSV snapshots of daily cumulative counts (confirmed, deaths, recovered) are
validated, cleaned and unpivoted into long feeds; the feeds are aligned into one fact table;
country-level and world-level tables, reports and data-quality checks are built from it.
Everything is DataFrame and Spark SQL code that runs on Spark's built-in operators.
"""

__version__ = "0.1.0"
