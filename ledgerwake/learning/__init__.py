"""ML models on warehouse data: segmentation, failure risk, forecasting and anomaly detection."""
