"""DataFrame operators: profiles, column roles, cleaning, correlation, charts, paging.

Each operator is a function of DataFrames (and column names) that returns a
DataFrame; only column lists, type decisions, guard results and a few summary
scalars ever reach the driver.
"""
