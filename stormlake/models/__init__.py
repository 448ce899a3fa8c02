"""Models trained on historical storm data: forecasts, wind estimates, probabilities and track clusters."""
