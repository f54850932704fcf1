"""Models trained on silver: pricing, risk, type imputation, segmentation, forecasts and themes."""
