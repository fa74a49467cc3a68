"""Monthly company revenue on Spark: collect filings, maintain a store, compute growth metrics and publish reports."""

__version__ = "0.1.0"
