"""Forecasting models, each run as a Spark job over a full table of time series.

Rule-based and smoothing models use Spark SQL. SARIMA and the trend model are fitted per series with
NumPy on the executors. Tree models are pooled across all series and trained with MLlib.
"""
