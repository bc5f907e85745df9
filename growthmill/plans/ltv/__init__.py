"""Lifetime value (LTV) calculation and forecasting for monthly buyer cohorts."""
