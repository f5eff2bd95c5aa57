"""Random forest regression models and their training data."""
