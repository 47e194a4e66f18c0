"""Predictive models, trained and applied with Spark."""
