"""Retail analytics on Apache Spark: builds governed data marts from raw sales records."""

__version__ = "0.1.0"
