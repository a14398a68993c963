"""A music-royalty warehouse on Spark: loads, audits, reports, matching and models."""

__version__ = "0.1.0"
