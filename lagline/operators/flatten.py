"""Flatten nested feed entities in two steps: first to trip updates, then to stop updates.

Apply lookups and filters between the steps, while there is still one row per trip rather than per stop.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.functions.clock import EPOCH_RANGE, nearest_hour

log = logging.getLogger(__name__)

STOP_UPDATES_PATH = "trip_update.stop_time_update"

TRIP_FIELDS = {
    "trip_id": "trip.trip_id",
    "feed_route_id": "trip.route_id",
    "start_date": "trip.start_date",
    "schedule_relationship": "trip.schedule_relationship",
    "vehicle_id": "vehicle.id",
    "reported_ts": "timestamp",
}

STOP_FIELDS = {
    "stop_sequence": "stop_sequence",
    "stop_id": "stop_id",
    "arrival_delay": "arrival.delay",
    "arrival_time": "arrival.time",
    "arrival_uncertainty": "arrival.uncertainty",
    "departure_delay": "departure.delay",
    "departure_time": "departure.time",
    "departure_uncertainty": "departure.uncertainty",
}

DELAY_FIELDS = ("stop_sequence", "arrival_delay", "departure_delay")
TIMED_DELAY_FIELDS = (
    "stop_sequence",
    "arrival_time",
    "departure_time",
    "arrival_delay",
    "departure_delay",
)


def flatten_trip_updates(
    entities_df: DataFrame, stop_fields: Sequence[str] = ("stop_sequence",)
) -> DataFrame:
    """Return one flat row per entity that has a trip update, with its stop updates in the `stops` array.

    The array holds only `stop_fields`, so the scan can prune all other nested columns.
    `update_ts` is the reported time, or null where the feed sends 0 for "unknown".
    """
    stops = F.arrays_zip(
        *(
            F.col(f"{STOP_UPDATES_PATH}.{STOP_FIELDS[name]}").alias(name)
            for name in stop_fields
        )
    )
    trip_cols = {
        name: F.col(f"trip_update.{path}") for name, path in TRIP_FIELDS.items()
    }
    derived_cols = {
        "update_ts": F.nullif(trip_cols["reported_ts"], F.lit(0)),
        "stops": stops,
        "n_stops": F.coalesce(
            F.array_size(f"{STOP_UPDATES_PATH}.{STOP_FIELDS[stop_fields[0]]}"), F.lit(0)
        ),
    }
    updates_df = entities_df.filter(F.col("trip_update").isNotNull()).withColumns(
        trip_cols | derived_cols
    )
    return updates_df.drop("trip_update").withColumnRenamed("id", "entity_id")


def explode_stop_updates(updates_df: DataFrame) -> DataFrame:
    """Explode `flatten_trip_updates` output to one row per stop update. `stop_pos` is its 1-based array position."""
    trip_cols = [name for name in updates_df.columns if name != "stops"]
    # Use an outer explode: for an inner one Spark adds a size filter that builds every array two more times.
    df = updates_df.select(
        *trip_cols, F.posexplode_outer("stops").alias("offset", "stop")
    )
    return df.filter(F.col("offset").isNotNull()).select(
        *trip_cols, (F.col("offset") + 1).alias("stop_pos"), "stop.*"
    )


def with_hour_bucket(
    df: DataFrame, bus_line: Column, epoch_col: str = "update_ts"
) -> DataFrame:
    """Add the staging table's `timestamp_rounded`, `hour` and `bus_nbr`.

    Observations without a timestamp are kept, with all three columns null.
    """
    bucket = F.col("timestamp_rounded")
    bucketed_df = df.withColumn("timestamp_rounded", nearest_hour(F.col(epoch_col)))
    return bucketed_df.withColumns(
        {"hour": F.hour(bucket), "bus_nbr": F.when(bucket.isNotNull(), bus_line)}
    )


def warn_on_invalid_timestamps(entities_df: DataFrame) -> None:
    """Log the number of trip updates with an out-of-range timestamp, such as one sent in milliseconds.

    Hourly metrics must exclude these updates. Parquet statistics let this scan skip files that have none.
    """
    reported_ts, (min_ts, max_ts) = F.col("trip_update.timestamp"), EPOCH_RANGE
    if n_invalid := entities_df.filter(
        (reported_ts < min_ts) | (reported_ts > max_ts)
    ).count():
        log.warning(
            "%d trip updates have a time outside the years 1 to 9999 and are left out",
            n_invalid,
        )
