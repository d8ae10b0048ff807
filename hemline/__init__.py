"""Apparel sales analytics on Apache Spark: ETL, reporting, machine learning and streaming."""

__version__ = "0.1.0"
