"""Monitoring jobs for drift, data quality and model performance."""
