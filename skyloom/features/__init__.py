"""Feature engineering for the forecasting models."""
