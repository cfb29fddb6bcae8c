"""Video engagement analytics on Spark: from API responses to tables, reports and models."""

__version__ = "0.1.0"
