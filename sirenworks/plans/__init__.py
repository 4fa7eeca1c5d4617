"""Analyses over dispatch records; each is a function from DataFrames to a DataFrame."""
