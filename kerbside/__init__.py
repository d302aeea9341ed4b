"""Kerbside: bus service coverage by stop and town, computed from GTFS timetables on Spark."""

__version__ = "0.1.0"
