"""Cost and utilization analytics for health claims, on Apache Spark."""

__version__ = "0.1.0"
