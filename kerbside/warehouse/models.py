"""The eleven warehouse models and the dependencies between them."""

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.values import malformed_text, parse_integer
from kerbside.operators.joins import prepare_join_sides, hint_join_by_row_count
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize
from kerbside.warehouse import frequency, staging, star

STOP_DIMENSION = "dim_paradas"
FACT_TABLE = "fct_paradas_por_viaje"
MART_TABLE = "mart_frecuencia_por_parada"

VIEWS = (
    "stg_routes",
    "stg_trips",
    "stg_stop_times",
    "stg_stops",
    "stg_calendar",
    "int_calendar_day_types",
)
STAR_TABLES = (STOP_DIMENSION, "dim_lineas", "dim_calendario", FACT_TABLE)
TABLES = (*STAR_TABLES, MART_TABLE)

# Parsers that derive these columns of stg_stop_times and the fact table from raw stop_times.
_VISIT_KEY_PARSERS = {
    "trip_id": F.col,
    "stop_id": F.col,
    "stop_sequence": parse_integer,
}


class AgencyModels(Mapping[str, DataFrame]):
    """One agency's models, keyed by published name. Each is built lazily on first access."""

    def __init__(self, feed: Feed, agency_id: str):
        self.feed = feed
        self.agency_id = agency_id
        self.scope = feed.scope

    def __getitem__(self, name: str) -> DataFrame:
        if name not in VIEWS + TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def __iter__(self) -> Iterator[str]:
        return iter(VIEWS + TABLES)

    def __len__(self) -> int:
        return len(VIEWS + TABLES)

    def keep(self, name: str) -> None:
        """Materialize a model eagerly, for jobs that read it more than once."""
        setattr(self, name, materialize(self[name]))

    def look_up(self, name: str, column: str, values_df: DataFrame) -> DataFrame:
        """Return the model's rows where ``column``, cast to string, matches a ``value`` in ``values_df``.

        The comparison is null-safe. Filters on stop time keys are pushed below the join with trips.
        """

        def filter_by_values(df: DataFrame, key_col: Column) -> DataFrame:
            return df.join(
                values_df,
                key_col.cast("string").eqNullSafe(F.col("value")),
                "left_semi",
            )

        if (
            name not in ("stg_stop_times", FACT_TABLE)
            or column not in _VISIT_KEY_PARSERS
        ):
            return filter_by_values(self[name], F.col(column))
        stop_times = filter_by_values(
            self.feed["stop_times"], _VISIT_KEY_PARSERS[column](column)
        )
        filtered_models = AgencyModels(
            self.feed.replacing(stop_times=stop_times), self.agency_id
        )
        filtered_models._trip_keys = self._trip_keys
        return filtered_models[name]

    @cached_property
    def stg_routes(self) -> DataFrame:
        return staging.cast_routes(self._routes, self.scope)

    @cached_property
    def stg_trips(self) -> DataFrame:
        return staging.cast_trips(self._trips, self.scope)

    @cached_property
    def stg_stop_times(self) -> DataFrame:
        return staging.cast_stop_times(self._stop_times, self.scope)

    @cached_property
    def stg_stops(self) -> DataFrame:
        located_stops = staging.located_stops(self.feed["stops"])
        agency_stops = staging.filter_agency_stops(
            *self._sides(located_stops, self._stop_keys, "stop_id"), self.scope
        )
        return staging.cast_stops(agency_stops, self.scope)

    @cached_property
    def stg_calendar(self) -> DataFrame:
        calendar = self.feed["calendar"]
        service_ids = staging.get_distinct_ids(self._trips, "service_id", self.scope)
        if self.scope:
            calendar, service_ids = self._sides(
                calendar, materialize(service_ids), "service_id"
            )
        return staging.cast_calendar(
            staging.filter_agency_calendar(calendar, service_ids, self.scope),
            self.scope,
        )

    @cached_property
    def int_calendar_day_types(self) -> DataFrame:
        return star.derive_service_day_types(self.stg_calendar, self.scope)

    @cached_property
    def dim_paradas(self) -> DataFrame:
        return star.build_stop_dimension(self.stg_stops, self.scope)

    @cached_property
    def dim_lineas(self) -> DataFrame:
        return star.build_route_dimension(self.stg_routes)

    @cached_property
    def dim_calendario(self) -> DataFrame:
        return star.build_service_dimension(self.stg_calendar, self.scope)

    @cached_property
    def fct_paradas_por_viaje(self) -> DataFrame:
        trips = hint_join_by_row_count(self._trip_keys)
        return star.stop_visits(
            self.stg_stop_times, trips, self.int_calendar_day_types, self.scope
        )

    @cached_property
    def mart_frecuencia_por_parada(self) -> DataFrame:
        return frequency.build_agency_mart(self.feed, self.agency_id)

    def with_malformed_sequence(self) -> DataFrame:
        """Return the rows that make ``stg_stop_times`` fail, filtered before the join with trips."""
        is_malformed = malformed_text(parse_integer, "stop_sequence").isNotNull()
        return staging.cast_stop_times(
            self._stop_times.filter(is_malformed), self.scope
        )

    def _sides(
        self, raw_df: DataFrame, materialized_df: DataFrame, join_key: str
    ) -> tuple[DataFrame, DataFrame]:
        """Prepare a raw table and a materialized table for a join on ``join_key``.

        Ids and times repeat across feeds, so the byte size of multi-feed input is a poor estimate
        of its memory footprint. Its tasks are sized by row count instead.
        """
        if self.scope:
            return prepare_join_sides(raw_df, materialized_df, self.feed.key(join_key))
        return raw_df, hint_join_by_row_count(materialized_df)

    @cached_property
    def _routes(self) -> DataFrame:
        return staging.filter_agency_routes(self.feed["routes"], self.agency_id)

    @cached_property
    def _trips(self) -> DataFrame:
        trips, routes = self.feed["trips"], self._routes
        if self.scope:
            trips, routes = self._sides(trips, routes, "route_id")
        return staging.filter_agency_trips(trips, routes, self.scope)

    @cached_property
    def _trip_keys(self) -> DataFrame:
        """The agency's trip keys, materialized so joins with stop times are planned from their actual size."""
        key_columns = self.feed.key("trip_id", "route_id", "service_id", "agency_id")
        return materialize(self._trips.select(key_columns))

    @cached_property
    def _stop_times(self) -> DataFrame:
        stop_times, trips = self._sides(
            self.feed["stop_times"], self._trip_keys, "trip_id"
        )
        return staging.filter_agency_stop_times(stop_times, trips, self.scope)

    @cached_property
    def _stop_keys(self) -> DataFrame:
        """The agency's stop ids, materialized so rereading the stops does not repeat the stop times join."""
        return materialize(
            staging.get_distinct_ids(self._stop_times, "stop_id", self.scope)
        )
