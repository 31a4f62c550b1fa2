"""Spark-native preparation, modelling and forecasting of monthly price series.

Raw monthly feeds (rainfall, macroeconomic indicators and prices) land as CSV
files for many independent series.  The package cleans and validates them,
keeps stored feature and target tables that only ever gain unseen months,
derives rolling and lagged features, tunes and fits one
scale-select-expand-ridge model per series and answers forecast requests,
all as DataFrame-to-DataFrame operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
