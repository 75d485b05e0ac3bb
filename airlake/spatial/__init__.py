"""Spatial analyses that match cities and files by distance."""
