"""A book-ratings warehouse on PySpark: ingestion, quality checks, rankings, streaming and models."""
