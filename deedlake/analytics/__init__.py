"""Sales reports and models. Each takes DataFrames and returns a DataFrame without modifying the lake."""
