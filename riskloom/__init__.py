"""Transaction-risk analytics on Spark: ingest, profile, train, score and monitor."""

__version__ = "0.1.0"
