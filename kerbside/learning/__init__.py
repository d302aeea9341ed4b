"""Models trained on timetables for stop clustering and anomaly detection."""
