"""Load, upsert, read and maintain keyed lake tables."""
