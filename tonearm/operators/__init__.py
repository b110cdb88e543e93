"""Domain-independent distributed operators.

Each takes DataFrames and returns a DataFrame, and stays parallel under data skew, when a single
key holds a large share of the rows.
"""
