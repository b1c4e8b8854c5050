"""Schema-generic modelling operators: DataFrames in, DataFrames out."""
