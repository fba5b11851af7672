"""Daily feed and app reports and their underlying time series."""
