"""Questions over rides loaded from the paged ride API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.durations import minutes_crossed


def avg_trip_minutes(rides: DataFrame) -> DataFrame:
    """Mean ride duration in minutes, counting minute boundaries crossed.

    Rides missing either time are left out; negative durations stay in.
    """
    minutes = minutes_crossed("trip_pickup_date_time", "trip_dropoff_date_time")
    return rides.agg(F.avg(minutes.cast("double")).alias("avg_minutes"))
