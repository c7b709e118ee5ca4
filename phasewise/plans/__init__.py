"""The analyses: each takes typed DataFrames and returns a lazy DataFrame."""
