"""Structured Streaming jobs that land pages and keep Silver and the warehouse current."""
