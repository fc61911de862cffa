"""Warehouse models defined as DataFrame transformations. None of them publishes a table."""
