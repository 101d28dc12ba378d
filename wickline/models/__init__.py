"""Statistical models and iterative analytics: forecasts, clustering, factors, nearest neighbours and regimes."""
