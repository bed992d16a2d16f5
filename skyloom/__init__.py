"""Weather time series on Spark: ingestion, cleaning, feature engineering, forecasting and monitoring."""

__version__ = "0.1.0"
