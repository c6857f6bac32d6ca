"""End-to-end jobs that execute the DataFrames built by other packages and write the results."""
