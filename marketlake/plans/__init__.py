"""Spark jobs over the raw feed, the lake layers and the warehouse."""
