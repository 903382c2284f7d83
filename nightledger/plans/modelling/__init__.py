"""Jobs that prepare training data and fit, validate and apply models."""
