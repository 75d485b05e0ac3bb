"""Batch jobs that move readings from the provider to the raw zone, the clean data and the warehouse."""
