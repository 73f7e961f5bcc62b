"""Models trained on warehouse data: recommendation, forecasting, segmentation, anomaly detection."""
