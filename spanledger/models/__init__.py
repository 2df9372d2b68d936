"""Models trained on ride and history data."""
