"""Structured Streaming jobs over the invoice and snapshot feeds."""
