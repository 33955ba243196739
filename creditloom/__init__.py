"""Creditloom: loan default analytics on Apache Spark, from raw servicer files to models and reports."""

__version__ = "0.1.0"
