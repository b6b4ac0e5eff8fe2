"""Models and settings learned from labeled pairs or from unlabeled location data."""
