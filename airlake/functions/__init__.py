"""Column expressions for timestamps, numbers, raw-zone paths and coordinates."""
