"""Models trained on historical plant data."""
