"""Metrics for the chain's dashboards: trends, channels, menu groups, items and baskets."""
