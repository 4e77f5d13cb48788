"""Graph algorithms that take and return DataFrames."""
