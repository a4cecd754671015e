"""General-purpose DataFrame operators, designed to stay distributed under key skew."""
