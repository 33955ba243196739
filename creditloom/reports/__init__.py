"""Reports on the loan book and its models. Each takes DataFrames and returns a DataFrame."""
