"""Models trained on the logs: forecasting, churn, user segmentation and CTR drivers."""
