"""Batch jobs on topics: producing, rewriting, replaying and monitoring messages."""
