"""Jobs: each builder is a function from input DataFrames to a DataFrame, and
each ``*_load`` function runs a whole job that writes tables."""
