"""Drug safety analytics over adverse event reports, in batch and streaming, on Apache Spark."""

__version__ = "0.1.0"
