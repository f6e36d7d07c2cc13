"""Job-posting analytics and data quality on Apache Spark."""

__version__ = "0.1.0"
