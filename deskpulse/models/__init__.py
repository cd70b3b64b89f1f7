"""Fitted models: predictions, forecasts, adjusted pace and agent segments."""
