"""Batch jobs that run plans against stored tables and publish the results."""
