"""Forecasts, risk scores and linear regressions that support planning."""
