"""Catalog lifecycle operations and reusable relational building blocks."""
