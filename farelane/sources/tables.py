"""Reading trip tables by path, with the schema checked before any row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
LABEL = "fare_amount"


class SchemaMismatch(ValueError):
    """A required column is missing or has a type that cannot be used."""


def scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every row and column of the table at ``path``, lazily; nothing is collected.

    ``fmt`` is passed to the reader, so a table format whose connector is
    installed (for example ``delta``) reads its current snapshot.
    """
    return spark.read.format(fmt).load(path)


def _is_timestamp(t: DataType) -> bool:
    return isinstance(t, (TimestampType, TimestampNTZType))


def check_trip_schema(schema: StructType, label: str | None = LABEL) -> None:
    """Fail, naming the column, when a required trip column is absent or unusable."""
    fields = {f.name: f.dataType for f in schema.fields}
    required: list[tuple[str, str]] = [(PICKUP, "timestamp"), (DROPOFF, "timestamp"), (DISTANCE, "numeric")]
    if label is not None:
        required.append((label, "numeric"))
    for name, kind in required:
        if name not in fields:
            raise SchemaMismatch(f"required column {name!r} is missing")
        t = fields[name]
        ok = _is_timestamp(t) if kind == "timestamp" else isinstance(t, NumericType)
        if not ok:
            raise SchemaMismatch(f"column {name!r} has type {t.simpleString()}, expected {kind}")


def load_trip_table(spark: SparkSession, path: str, label: str | None = LABEL, fmt: str = "parquet") -> DataFrame:
    """The raw trips table at ``path``, every row and column unchanged.

    The check runs on the schema the reader reports, so a bad table fails
    during planning, before any task reads a row.
    """
    df = scan(spark, path, fmt)
    check_trip_schema(df.schema, label)
    return df


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FLOATING = (FloatType, DoubleType)


def conform(df: DataFrame, signature: StructType, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Select ``keep`` columns, then the signature's columns in signature order.

    Names match exactly. Allowed conversions: zoned timestamp to
    ``timestamp_ntz`` keeping the wall-clock value, and any integer or float
    type to double. Anything else fails before rows are read.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(k) for k in keep]
    for f in signature.fields:
        if f.name not in fields:
            raise SchemaMismatch(f"input has no column {f.name!r} required by the model signature")
        have, want = fields[f.name], f.dataType
        if have == want:
            cols.append(F.col(f.name))
        elif isinstance(want, TimestampNTZType) and isinstance(have, TimestampType):
            cols.append(F.col(f.name).cast("timestamp_ntz").alias(f.name))
        elif isinstance(want, DoubleType) and isinstance(have, _INTEGRAL + _FLOATING):
            cols.append(F.col(f.name).cast("double").alias(f.name))
        else:
            raise SchemaMismatch(
                f"column {f.name!r} has type {have.simpleString()}, "
                f"which cannot be converted losslessly to {want.simpleString()}"
            )
    return df.select(*cols)


TRIP_SIGNATURE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": PICKUP, "type": "timestamp_ntz", "nullable": True, "metadata": {}},
            {"name": DROPOFF, "type": "timestamp_ntz", "nullable": True, "metadata": {}},
            {"name": DISTANCE, "type": "double", "nullable": True, "metadata": {}},
        ],
    }
)
