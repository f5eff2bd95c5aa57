"""DataFrame transformations for feature selection, each usable on its own."""
