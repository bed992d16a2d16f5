"""Missing-value imputation and end-to-end preprocessing of daily and hourly observations."""
