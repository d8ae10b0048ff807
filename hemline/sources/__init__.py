"""Readers and writers: CSV feeds, landing tables, the warehouse, archives, databases and models."""
