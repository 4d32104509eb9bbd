"""Readers and writers: the given tables, topics, the arrivals table, the feed."""
