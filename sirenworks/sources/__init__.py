"""Readers for the stored tables and the raw CSV feed."""
