"""Operators: DataFrame-to-DataFrame steps of the planning jobs.  Each takes
and returns lazy DataFrames, so callers compose them into one plan."""
