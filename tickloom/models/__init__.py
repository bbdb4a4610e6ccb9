"""Models trained on rate data: forecasts, clusters, factors, regimes and anomaly scores."""
