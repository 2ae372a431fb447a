"""Prediction and clustering models trained on booking data."""
