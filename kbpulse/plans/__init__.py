"""Query plans: the dashboard's queries and the data-quality and analytics
queries, each a function from input DataFrames to a result DataFrame.

Modules that can state their result in plain SQL keep that SQL (DuckDB
dialect, over tables named as in the data folder) beside the code as a
constant ending in ``_SQL``; the tests compare both.
"""
