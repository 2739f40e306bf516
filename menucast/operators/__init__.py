"""DataFrame-to-DataFrame operators: sales rollups, prices, seasonality, features, encoding, forecasting."""
