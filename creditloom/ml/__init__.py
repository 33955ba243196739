"""Spark MLlib models and model explainability tools."""
