"""Jobs that score prediction requests and query the prediction log."""
