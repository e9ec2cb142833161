"""Layer transforms, marts and reports, each a function of DataFrames."""
