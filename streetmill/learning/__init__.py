"""Models that impute missing map data and flag records for review."""
