"""Metrics, time series and rankings for dashboards. Rendering is left to the caller."""
