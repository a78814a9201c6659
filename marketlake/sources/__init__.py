"""Readers and writers: the landing zone, Bronze JSON, Silver and Gold Parquet, the warehouse catalog."""
