"""Machine learning models trained on historical warehouse data."""
