"""Clustering for data with mixed continuous and categorical features."""
