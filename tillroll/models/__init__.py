"""Fitted models. Rows stay distributed; the driver collects only parameters of bounded size."""
