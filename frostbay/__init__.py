"""Ingestion, modelling and analytics for refrigerated fruit stores on Apache Spark."""

__version__ = "0.1.0"
