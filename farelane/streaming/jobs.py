"""Structured Streaming jobs over a folder of arriving trip files.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarted with the same checkpoint and sink continues where it stopped:
file sinks commit each micro-batch once, and the aggregate jobs rewrite
their whole result from the state they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelane.functions.time import present
from farelane.plans.scoring import score_rows, signature_of
from farelane.registry.store import Registry, model_uri
from farelane.session import join_path, path_exists, small_table
from farelane.sources.tables import LABEL, PICKUP

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def trip_stream(spark: SparkSession, source: str, schema: StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip files under ``source`` as a stream, oldest file first."""
    _state_on_disk(spark)
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _state_on_disk(spark: SparkSession) -> None:
    """Keep stream state in RocksDB on the executors' disks, unless the session names another store."""
    if not spark.conf.get(STATE_STORE, ""):
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _write(df: DataFrame, sink: str, checkpoint: str, available_now: bool, mode: str = "append"):
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode(mode)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def pinned_model_uri(spark: SparkSession, registry: Registry, uri: str, checkpoint: str) -> str:
    """The version-pinned URI a stream scores with, fixed at its first start.

    On the first start ``uri`` is resolved once and its version written next
    to the checkpoint; later restarts read that pin, so moving an alias never
    changes the predictions of a running or resumed stream.
    """
    pin = join_path(checkpoint, "_pinned_model")
    if path_exists(spark, join_path(pin, "_SUCCESS")):
        return spark.read.text(pin).first()[0]
    resolved = registry.resolve(uri)
    pinned = model_uri(resolved.name, version=resolved.version)
    small_table(spark, [(pinned,)], "value string").coalesce(1).write.mode("overwrite").text(pin)
    return pinned


def start_scoring_stream(
    spark: SparkSession,
    source: str,
    registry: Registry,
    uri: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    schema: StructType | None = None,
    with_version: bool = False,
) -> StreamingQuery:
    """Score every arriving trip with the pinned version; each row reaches the sink once.

    ``with_version`` adds the number of that version to every row.
    """
    pinned = pinned_model_uri(spark, registry, uri, checkpoint)
    resolved, model = registry.load(pinned)
    scored = score_rows(model, trip_stream(spark, source, schema, max_files_per_trigger), signature=signature_of(resolved))
    if with_version:
        scored = scored.withColumn("version", F.lit(resolved.version).cast("long"))
    return _write(scored, sink, checkpoint, available_now).start()


def hourly_fare_stats(trips: DataFrame) -> DataFrame:
    """Per one-hour pickup window: trips, labeled trips and their mean fare. Works on batch or stream."""
    fare = F.when(present(LABEL), F.col(LABEL))
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.window(PICKUP, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count(fare).alias("labeled"), F.avg(fare).alias("mean_fare"))
        .select(F.col("w.start").alias("window_start"), "trips", "labeled", "mean_fare")
    )


def start_hourly_fare_stats(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``out`` equal to the hourly stats of every trip seen so far, late rows included.

    No watermark: a late row updates its window whenever it arrives. Each
    micro-batch rewrites the whole (small: one row per hour) result from the
    checkpointed state, so a replayed batch writes the same table again.
    """
    stats = hourly_fare_stats(trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = stats.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def first_delivery_state(trips: DataFrame) -> DataFrame:
    """Per trip_id: its earliest row so far, and the first and last micro-batch it was seen in.

    On a stream this is an update-mode aggregate whose state (one row per
    trip) lives in the checkpoint's state store, entirely JVM-side. The
    earliest row is the minimum of ``struct(ingest_ts, ...)``; copies with
    equal ``ingest_ts`` are identical, so ties do not matter. The batch
    time is the micro-batch timestamp Spark records in the offset log, so a
    replayed batch sees the same value.
    """
    rest = [c for c in trips.columns if c != "ingest_ts"]
    return (
        trips.withColumn("_batch_time", F.current_timestamp())
        .groupBy("trip_id")
        .agg(
            F.min(F.struct("ingest_ts", *rest)).alias("first"),
            F.min("_batch_time").alias("first_batch_time"),
            F.max("_batch_time").alias("last_batch_time"),
        )
    )


def new_first_deliveries(updated: DataFrame, columns: list[str]) -> DataFrame:
    """Trips of an update whose every row so far arrived in this micro-batch, as their earliest row.

    A trip already emitted by an earlier batch has an older first batch time
    and is skipped, so later repeats and resends never reach the output.
    """
    fresh = updated.where(F.col("first_batch_time") == F.col("last_batch_time"))
    return fresh.select(*[F.col(f"first.{c}").alias(c) for c in columns])


def start_first_delivery(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append each trip's first delivery to ``sink`` once, in the micro-batch where the trip first appears.

    Micro-batch ``n`` writes the folder ``<sink>/batch_id=<n>`` in overwrite
    mode, so a batch replayed after a failure replaces its own output instead
    of adding to it. Read the result with :func:`read_first_deliveries`.
    """
    stream = trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    columns = stream.columns

    def publish(batch: DataFrame, batch_id: int) -> None:
        new_first_deliveries(batch, columns).write.mode("overwrite").parquet(join_path(sink, f"batch_id={batch_id}"))

    writer = first_delivery_state(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_first_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """The first-delivery rows written so far, without the per-batch folder column."""
    return spark.read.parquet(sink).drop("batch_id")


def hourly_counts_watermarked(trips: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly pickup counts; a window is final once the watermark passes its end plus ``lateness``.

    Rows whose window is already final when they arrive are dropped.
    Watermarks need a zoned timestamp, so the wall clock is read as UTC, which
    has every hour once, and the window bounds are turned back the same way.
    """
    p = F.col(PICKUP)
    event = F.make_timestamp(F.year(p), F.month(p), F.dayofmonth(p), F.hour(p), F.minute(p), F.extract(F.lit("SECOND"), p), F.lit("UTC"))
    clock = "TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds({}))"
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .withColumn("_event_time", event)
        .withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.expr(clock.format("w.start")).alias("window_start"),
            F.expr(clock.format("w.end")).alias("window_end"),
            "trips",
        )
    )


def start_hourly_counts_watermarked(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    stream = trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return _write(hourly_counts_watermarked(stream, lateness), sink, checkpoint, available_now).start()
