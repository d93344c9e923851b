"""Models trained on bars: forecasts, anomalies, regimes, clusters, factors and similarity search."""
