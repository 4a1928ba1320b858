"""Structured Streaming jobs over the order table, the order lines and the status change feed."""
