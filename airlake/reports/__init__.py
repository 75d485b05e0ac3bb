"""Reports over the star schema, for dashboards and analysts."""
