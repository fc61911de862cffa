"""Readers and writers for topics, landing files, source databases and warehouse tables."""
