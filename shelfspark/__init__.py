"""Multi-store item reporting and price auditing on Apache Spark."""

__version__ = "0.2.0"
