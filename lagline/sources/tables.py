"""Read the input tables, each stored as a `<table>.parquet` file or directory in a common data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.session import FORCE_SKEW_JOIN_KEY, configure_session
from lagline.sinks.location import Location
from lagline.sources.schemas import TABLE_SCHEMAS

Day = datetime.date | str


def filter_by_day_range(
    df: DataFrame, first_day: Day | None, last_day: Day | None
) -> DataFrame:
    """Filter `df` to an inclusive `feed_day` range. A bound of None leaves that side unbounded."""
    if first_day:
        df = df.filter(F.col("feed_day") >= F.lit(first_day).cast("date"))
    if last_day:
        df = df.filter(F.col("feed_day") <= F.lit(last_day).cast("date"))
    return df


class TableReader:
    """Reads the tables in a data directory with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        # These tables can be heavily skewed by line or trip. An explicit session setting takes precedence.
        spark.conf.set(FORCE_SKEW_JOIN_KEY, spark.conf.get(FORCE_SKEW_JOIN_KEY, "true"))
        self.folder = Location(spark, str(data_dir))

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.location(name).uri
        )

    def readable(self, name: str) -> DataFrame:
        """Read the table, skipping corrupt files. Use only to plan work; the actual processing still hits those files."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[name]).option(
            "ignoreCorruptFiles", True
        )
        return reader.parquet(self.location(name).uri)

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files instead of the declared schema."""
        return self.spark.read.parquet(self.location(name).uri)

    def feed(self, source: str) -> DataFrame:
        """Return the feed entities for `source`, either 'archive' or 'live'."""
        return self["feed_entities"].filter(F.col("source") == source)

    def departures(self) -> DataFrame:
        """Return the observations with a non-null departure delay."""
        return self["stop_delays"].filter(F.col("departure_delay").isNotNull())

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        table_path = self.location(name)
        # The file stream source requires a directory or a glob, so a single file is passed as a glob.
        return reader.parquet(
            (
                self.folder / f"{{{table_path.name}}}"
                if table_path.is_file()
                else table_path
            ).uri
        )
