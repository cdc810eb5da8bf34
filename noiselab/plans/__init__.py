"""The analyses, each a function from DataFrames to a DataFrame, with reference SQL beside them."""
