"""Models trained on the demand history and the catalog."""
