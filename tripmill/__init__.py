"""Build zone performance tables from taxi trips and collect metrics for tuning Spark jobs."""

__version__ = "0.1.0"
