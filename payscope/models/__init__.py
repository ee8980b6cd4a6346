"""Salary model training, tuning, prediction and persistence."""
