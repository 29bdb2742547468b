"""A marketing warehouse for consumer web visits, built from Spark DataFrame jobs."""

__version__ = "0.1.0"
