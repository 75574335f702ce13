"""Estimates and models: duration curves, demand forecasts, price spike risk and unit clustering."""
