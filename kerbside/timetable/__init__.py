"""Analysis of the cleaned timetable across all agencies, based on actual service dates."""
