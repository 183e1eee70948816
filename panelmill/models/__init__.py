"""Statistical models fitted to the case history: growth, death lag, imputation, forecasts, clusters, outliers."""
