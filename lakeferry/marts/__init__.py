"""Retail data marts built on the lake: orders enriched with lookups, and refunds."""
