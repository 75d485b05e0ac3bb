"""Per-city time-series analyses: coverage, exposure, events and trends."""
