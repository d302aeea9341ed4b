"""Geospatial analysis of stop locations, route shapes and proximity."""
