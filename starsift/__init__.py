"""Curate product reviews and classify their sentiment on Apache Spark."""

__version__ = "0.1.0"
