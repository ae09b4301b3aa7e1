"""Data profiling reports for person-level DataFrames."""
