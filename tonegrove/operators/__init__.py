"""Transformations from DataFrames to DataFrames or fitted models, independent of storage paths."""
