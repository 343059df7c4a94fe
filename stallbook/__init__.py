"""Marketplace sales analytics on Apache Spark.

Raw CSV files are loaded into typed Bronze tables, one wide Silver table and three Gold marts, which feed
reports, data quality checks, models and a board digest. `stallbook.plans` contains the predefined jobs.
"""

__version__ = "0.1.0"
