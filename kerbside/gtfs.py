"""GTFS table, file and column definitions used by the library."""

RAW_TABLES = (
    "agency",
    "routes",
    "trips",
    "stop_times",
    "stops",
    "calendar",
    "calendar_dates",
    "shapes",
)

TABLE_SUFFIX = ".txt"

# Lineage metadata for each raw row: source archive member, snapshot date and load timestamp.
LINEAGE_COLUMNS = ("_source_file", "_extraction_date", "_loaded_at")

# Files an archive must contain to be a valid feed, in alphabetical order.
REQUIRED_MEMBERS = (
    "agency.txt",
    "calendar.txt",
    "routes.txt",
    "stop_times.txt",
    "stops.txt",
    "trips.txt",
)

DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# Published labels for the two day types, mapped to their calendar columns.
WEEKDAY = "laborable"
WEEKEND = "fin_de_semana"
DAY_TYPES = {WEEKDAY: DAYS[:5], WEEKEND: DAYS[5:]}

# Raw columns required by the warehouse. A feed missing any of them cannot be built.
MODEL_COLUMNS = {
    "routes": (
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_type",
        "route_color",
        "route_text_color",
    ),
    "trips": (
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "direction_id",
        "shape_id",
    ),
    "stop_times": (
        "trip_id",
        "stop_id",
        "arrival_time",
        "departure_time",
        "stop_sequence",
    ),
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "calendar": ("service_id", *DAYS, "start_date", "end_date"),
}

# Optional raw columns read by the network-wide jobs.
OPTIONAL_COLUMNS = {
    "stops": ("zone_id",),
    "calendar_dates": ("service_id", "exception_date", "exception_type"),
    "shapes": ("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"),
}
