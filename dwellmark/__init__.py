"""Content and audience analytics on Spark: ETL, data marts, KPIs, streaming jobs and models."""

__version__ = "0.1.0"
