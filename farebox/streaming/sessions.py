"""Sessions of trips per key: runs of pickups no more than a gap apart.

A session is a maximal run of one key's pickups in which each pickup is at
most ``gap`` after the previous one; it starts at its first pickup and ends
at its last pickup plus the gap. Event times are wall-clock pickup times
read as UTC.

``sessionize`` takes batch and streaming frames alike. On a stream it
groups by ``session_window``: ``complete`` output keeps every session open
to late rows (the result equals the batch result), while ``append`` output
with a watermark emits each session once it is closed and drops rows that
arrive behind the watermark.

On a batch frame it uses ``sessionize_batch``, which never sorts a whole key
in one task: a key with a third of all rows is cut into time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.durations import utc_instant

Keys = str | Sequence[str]


def _key_names(key: Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_struct(key: Keys) -> Column:
    """All key columns as one comparable value (NULLs compare equal in grouping)."""
    return F.struct(*[F.col(k) for k in _key_names(key)])


def sessionize(
    trips: DataFrame,
    key: Keys = "PULocationID",
    ts: str = "lpep_pickup_datetime",
    gap: str = "30 minutes",
    watermark: str | None = None,
) -> DataFrame:
    """Sessions per ``key`` (one column or several; NULL is a key of its own).

    Rows without a time are ignored.
    """
    if not trips.isStreaming and watermark is None:
        return sessionize_batch(trips, key, ts, gap)
    return sessionize_window(trips, key, ts, gap, watermark)


def sessionize_window(
    trips: DataFrame,
    key: Keys = "PULocationID",
    ts: str = "lpep_pickup_datetime",
    gap: str = "30 minutes",
    watermark: str | None = None,
) -> DataFrame:
    """Sessions by ``session_window`` grouping (the streaming form; one key per task)."""
    events = trips.filter(F.col(ts).isNotNull()).withColumn("_event_time", utc_instant(ts))
    if watermark is not None:
        events = events.withWatermark("_event_time", watermark)
    grouped = events.groupBy(*[F.col(k) for k in _key_names(key)], F.session_window("_event_time", gap).alias("_session"))
    return grouped.agg(F.count(F.lit(1)).alias("trips")).select(
        *_key_names(key),
        F.col("_session.start").alias("session_start"),
        F.col("_session.end").alias("session_end"),
        "trips",
    )


def _seconds(interval: str) -> int:
    """Seconds of a simple interval such as '30 minutes' or '1 day'."""
    amount, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.lower().rstrip("s")]
    return int(float(amount) * scale)


def sessionize_batch(
    trips: DataFrame,
    key: Keys = "PULocationID",
    ts: str = "lpep_pickup_datetime",
    gap: str = "30 minutes",
    bucket: str = "1 day",
) -> DataFrame:
    """Sessions of a batch frame without sorting a whole key in one task.

    1. Events are placed in time buckets; within each (key, bucket) the
       previous event comes from ``lag``.
    2. A small table with one row per (key, bucket) carries each bucket's
       last time and its count of session starts forward to the next
       bucket of the same key, so the first event of a bucket knows the
       event before it and every event gets a global session number.
    3. Sessions are aggregated per (key, session number) with partial
       aggregation, so even one very long session is combined map-side.

    Exactly ``gap`` apart still joins a session; the result equals the
    ``session_window`` grouping.
    """
    g_micros = _seconds(gap) * 1_000_000
    b_micros = _seconds(bucket) * 1_000_000
    events = trips.filter(F.col(ts).isNotNull()).select(
        _key_struct(key).alias("_k"),
        F.unix_micros(utc_instant(ts)).alias("_t"),
    )
    events = events.withColumn("_b", F.floor(F.col("_t") / F.lit(b_micros)))
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    events = events.withColumn("_prev", F.lag("_t").over(in_bucket))
    inner_start = F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > g_micros)
    events = events.withColumn("_start_in_bucket", inner_start.cast("int"))

    buckets = events.groupBy("_k", "_b").agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.sum("_start_in_bucket").alias("_inner_starts"),
    )
    by_key = Window.partitionBy("_k").orderBy("_b")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(by_key))
    first_starts = (F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > g_micros)).cast("int")
    buckets = buckets.withColumn("_bucket_starts", F.col("_inner_starts") + first_starts)
    buckets = buckets.withColumn("_starts_before", F.coalesce(F.sum("_bucket_starts").over(before), F.lit(0)))
    carry = buckets.select(F.col("_k").alias("_ck"), F.col("_b").alias("_cb"), "_prev_last", "_starts_before")

    joined = events.join(carry, F.col("_k").eqNullSafe(F.col("_ck")) & (F.col("_b") == F.col("_cb")))
    first_in_bucket_starts = (F.col("_prev_last").isNull() | (F.col("_t") - F.col("_prev_last") > g_micros)).cast("int")
    starts_here = F.when(F.col("_prev").isNull(), first_in_bucket_starts).otherwise(F.col("_start_in_bucket"))
    # A range frame gives events with equal times one running value, so a
    # tie group never straddles two sessions whatever order peers take.
    running = Window.partitionBy("_k", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = joined.withColumn("_starts", starts_here).withColumn(
        "_sid", F.col("_starts_before") + F.sum("_starts").over(running)
    )
    sessions = numbered.groupBy("_k", "_sid").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("trips")
    )
    return sessions.select(
        *[F.col("_k")[k].alias(k) for k in _key_names(key)],
        F.timestamp_micros(F.col("_s")).alias("session_start"),
        F.timestamp_micros(F.col("_e") + F.lit(g_micros)).alias("session_end"),
        "trips",
    )
