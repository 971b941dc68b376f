"""Declared schemas and per-service column names of the trip files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Money and distances are kept to the cent.
AMOUNT = T.DecimalType(18, 2)


@dataclass(frozen=True)
class Service:
    """Names that differ between the metered services."""

    name: str
    pickup: str
    dropoff: str
    columns: tuple[tuple[str, T.DataType], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self, amount_type: T.DataType = T.DoubleType()) -> T.StructType:
        """Declared schema of the service's file, amounts as ``amount_type``."""
        fields = []
        for name, dtype in self.columns:
            if isinstance(dtype, T.DoubleType):
                dtype = amount_type
            fields.append(T.StructField(name, dtype, True))
        return T.StructType(fields)


def _trip_columns(prefix: str, green: bool) -> tuple[tuple[str, T.DataType], ...]:
    s, ts, i, d = T.StringType(), T.TimestampNTZType(), T.LongType(), T.DoubleType()
    cols = [
        ("VendorID", s),
        (f"{prefix}_pickup_datetime", ts),
        (f"{prefix}_dropoff_datetime", ts),
        ("store_and_fwd_flag", s),
        ("RatecodeID", s),
        ("PULocationID", s),
        ("DOLocationID", s),
        ("passenger_count", i),
        ("trip_distance", d),
        ("fare_amount", d),
        ("extra", d),
        ("mta_tax", d),
        ("tip_amount", d),
        ("tolls_amount", d),
    ]
    if green:
        cols.append(("ehail_fee", d))
    cols += [("improvement_surcharge", d), ("total_amount", d), ("payment_type", i)]
    if green:
        cols.append(("trip_type", s))
    cols.append(("congestion_surcharge", d))
    return tuple(cols)


GREEN = Service("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", _trip_columns("lpep", True))
YELLOW = Service("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", _trip_columns("tpep", False))
SERVICES = {"green": GREEN, "yellow": YELLOW}

FHV_SCHEMA = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropOff_datetime", T.TimestampNTZType()),
        T.StructField("PUlocationID", T.StringType()),
        T.StructField("DOlocationID", T.StringType()),
        T.StructField("SR_Flag", T.LongType()),
        T.StructField("Affiliated_base_number", T.StringType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("locationid", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Fields of one published trip message, as they travel on the wire.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("lpep_pickup_datetime", T.StringType()),
        T.StructField("lpep_dropoff_datetime", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
    ]
)


def service(name: str) -> Service:
    try:
        return SERVICES[name.lower()]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; expected one of {sorted(SERVICES)}") from None
