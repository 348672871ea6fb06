"""Feature preparation, training and comparison of delay models."""
