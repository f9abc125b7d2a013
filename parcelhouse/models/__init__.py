"""Prediction, segmentation and forecasting models trained on warehouse data."""
