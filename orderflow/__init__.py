"""Spark batch and streaming jobs for order-event processing and analytics in an online shop."""

__version__ = "0.1.0"
