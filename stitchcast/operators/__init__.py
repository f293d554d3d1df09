"""DataFrame transformations for cleaning, time series, features, seasonality and reports.

Operators on demand series take ``keys``, the columns that identify a series, so the same code
works at the shop, category or design level.
"""
