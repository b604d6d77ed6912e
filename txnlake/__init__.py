"""A PySpark lakehouse for a bank's hourly transaction feed."""

__version__ = "0.1.0"
