"""The queries, as functions from input DataFrames to a result DataFrame.

Each module also holds, as SQL constants, a DuckDB statement of what its
queries return over the same tables; the test suite runs both and compares.
"""
