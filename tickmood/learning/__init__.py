"""Models and thresholds fitted to the feeds."""
