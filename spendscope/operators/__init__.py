"""Transformations and reports that take DataFrames and return DataFrames.

To handle data skew, where one customer or campaign accounts for much of a table, facts are
aggregated before joins and window functions run only on pre-aggregated rows.
"""
