"""End-of-day equity analytics on Spark: vendor data ingestion, scoring, position sizing and trade plan tracking."""

__version__ = "0.3.0"
