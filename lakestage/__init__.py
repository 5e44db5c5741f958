"""Layered batch pipelines on Spark: delivered CSV extracts become a raw text
table, an Avro landing table, a cleaned Parquet table partitioned by model
year and a grouped summary, exported as one CSV file and a document collection.
Analytics, quality checks and reconciliations run over the same layers.
"""

__version__ = "0.1.0"
