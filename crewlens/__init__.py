"""Workforce analytics on Spark, integrating HR records, hiring data and HR tickets."""

__version__ = "0.1.0"
