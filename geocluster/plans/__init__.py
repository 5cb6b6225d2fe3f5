"""Whole jobs over a folder of photo tables; each takes (spark, folder) and returns a DataFrame."""
