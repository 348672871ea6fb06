"""Lookups against the GTFS trips and routes tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagline.functions.basic import parse_direction_id
from lagline.operators.lookup import enrich, build_lookup_table

# GTFS route types.
BUS, METRO = "700", "401"


def with_trip(
    updates: DataFrame,
    trips: DataFrame,
    columns: Sequence[str] = (),
    known_only: bool = False,
) -> DataFrame:
    """Add `route_id` and `columns` from `trips`. Unmatched rows get nulls, or are dropped if `known_only` is set."""
    trip_lookup = build_lookup_table(trips, "trip_id", ["route_id", *columns])
    return (
        updates.join(trip_lookup, "trip_id")
        if known_only
        else enrich(updates, ("trip_id", trip_lookup))
    )


def with_route(
    updates: DataFrame,
    routes: DataFrame,
    columns: Sequence[str] = ("route_short_name",),
) -> DataFrame:
    """Add `columns` from `routes`. Unmatched rows get nulls."""
    return enrich(
        updates, ("route_id", build_lookup_table(routes, "route_id", columns))
    )


def with_line(
    updates: DataFrame, trips: DataFrame, routes: DataFrame, known_only: bool = False
) -> DataFrame:
    """Add the line (`bus_nbr`) and numeric `direction_id`, matching the staging table schema."""
    enriched = with_route(
        with_trip(updates, trips, ["direction_id"], known_only), routes
    )
    renamed = enriched.withColumnRenamed("route_short_name", "bus_nbr")
    return renamed.withColumn("direction_id", parse_direction_id(F.col("direction_id")))


def line_by_trip(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return a lookup table from `trip_id` to line (`bus_nbr`), excluding trips with no known line."""
    trip_routes = with_route(build_lookup_table(trips, "trip_id", ["route_id"]), routes)
    return trip_routes.select(
        "trip_id", F.col("route_short_name").alias("bus_nbr")
    ).dropna()


def get_trips_for_lines(
    trips: DataFrame,
    routes: DataFrame,
    lines: Sequence[str],
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the route and numeric direction of each trip with any record on a route named in `lines`.

    Several routes may share a name. Trips are deduplicated after filtering, keeping the last matching record.
    """
    matching_routes = routes.filter(F.col("route_short_name").isin(*lines)).select(
        *scope_keys, "route_id"
    )
    matching_trips = trips.join(matching_routes, [*scope_keys, "route_id"], "left_semi")
    trip_lookup = build_lookup_table(
        matching_trips, "trip_id", ["route_id", "direction_id"], scope_keys
    )
    return trip_lookup.withColumn(
        "direction_id", parse_direction_id(F.col("direction_id"))
    )
