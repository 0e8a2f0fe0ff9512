"""DataFrame operators of the quality pipeline."""
