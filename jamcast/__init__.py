"""Road-incident analytics and congestion forecasts on Apache Spark."""

__version__ = "0.1.0"
