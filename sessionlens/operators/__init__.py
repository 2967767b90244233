"""Table transformations. Each takes DataFrames and returns a DataFrame."""
