"""Forecasting methods, forecast evaluation and branch similarity models."""
