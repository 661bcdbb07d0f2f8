"""Contract-driven bronze, silver and gold tables with quality gates, on plain Apache Spark."""

__version__ = "0.1.0"
