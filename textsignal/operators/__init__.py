"""DataFrame operators for validation, splitting, models, training and metrics."""
