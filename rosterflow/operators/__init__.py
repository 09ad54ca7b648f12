"""Relational building blocks: bounded broadcasts, lookups, keyed dedup, merges."""
