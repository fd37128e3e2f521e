"""Reusable DataFrame operators: feeds, temporal joins, pricing, items, sales."""
