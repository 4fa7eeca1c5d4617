"""Preparation of text corpora for language models: one module per operator."""
