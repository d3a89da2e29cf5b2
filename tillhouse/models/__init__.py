"""Forecasting, prediction, segmentation and planning models built on the shop's historical data."""
