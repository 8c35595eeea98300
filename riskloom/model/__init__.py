"""Fraud classifier training, scoring and model bundle persistence."""
