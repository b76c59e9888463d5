"""End-to-end transformations from input DataFrames to a result DataFrame."""
