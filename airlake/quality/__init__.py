"""Data quality checks for each stage: the registry, API calls, raw zone, staging tables and warehouse."""
