"""Forecasting, classification and clustering models trained on the sales history."""
