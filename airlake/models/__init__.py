"""Statistical models fitted to the stored fact tables."""
