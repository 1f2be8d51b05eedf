"""Operators for preparing training text: scoring, counting, filtering, de-duplication, mixing and sharding."""
