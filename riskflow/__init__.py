"""Credit-card account analytics on Apache Spark: cleaning, loading, monitoring and default prediction."""

__version__ = "0.1.0"
