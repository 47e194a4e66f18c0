"""Data sources and sinks: input datasets, stored tables, topics and databases."""
