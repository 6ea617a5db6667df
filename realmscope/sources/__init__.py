"""Input table schemas and storage utilities for job-managed tables."""
