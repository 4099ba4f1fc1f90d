"""Models fitted to trip data: tariffs, prediction, forecasting, clustering, anomaly detection."""
