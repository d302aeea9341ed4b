"""Default parameter values for the built-in queries."""

from datetime import date

AGENCY_ID = "AG0"
HUB_STOP_ID = "00000001"
EXTRACTION_DATE = date(2026, 8, 3)
WEEKDAY_DATE = date(2026, 8, 5)
WEEKEND_DATE = date(2026, 8, 8)

# Number of bucket directories per date used by the daily jobs that ingest all feeds.
FEED_BUCKETS = 8
