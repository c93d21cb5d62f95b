"""Trend, anomaly and fraud models, with sampling and tuning utilities."""
