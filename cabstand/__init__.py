"""Trip analytics for a city's taxi service, built on open-source Apache Spark."""

__version__ = "0.1.0"
