"""Domain jobs as functions from source DataFrames to result DataFrames."""
