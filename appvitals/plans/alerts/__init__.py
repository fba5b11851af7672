"""Anomaly alerts on 15-minute metrics, with rule tuning and root cause analysis."""
