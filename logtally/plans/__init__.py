"""End-to-end jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Reports are as of
``now``; see :data:`logtally.plans.tables.DEFAULT_NOW`.
"""
