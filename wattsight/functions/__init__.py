"""Column functions: pure expressions that work on batch and streaming DataFrames."""
