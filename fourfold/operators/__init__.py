"""DataFrame transformations and training loops."""
