"""Models trained on the reading archive."""
