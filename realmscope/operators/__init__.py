"""Distributed algorithms that are not built into Spark and are shared by several jobs."""
