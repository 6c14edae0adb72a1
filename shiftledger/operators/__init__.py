"""Transformations for the shift report, and the skew-safe helpers they share.

Every operator takes DataFrames and returns a DataFrame. None reads from a path or the system clock.
"""
