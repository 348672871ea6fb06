"""Target variables for departure models: the waiting time and the binary delay label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagline.functions.basic import flag

# A departure counts as delayed if its delay exceeds this many seconds.
DELAY_THRESHOLD = 0.1


def is_delayed(delay_col: str = "departure_delay") -> Column:
    """Return the classification label: 1 if the delay exceeds `DELAY_THRESHOLD`, otherwise 0."""
    return flag(F.col(delay_col) > DELAY_THRESHOLD)


def waiting_time() -> Column:
    """Return the departure delay clipped at 0, since early departures do not reduce a passenger's wait."""
    delay = F.col("departure_delay")
    return F.when(delay < 0, 0).otherwise(delay)
