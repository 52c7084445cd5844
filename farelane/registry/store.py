"""Run, version and alias records kept as append-only Parquet tables under a root.

Layout under ``root``::

    runs/       one row per training run (parameters, metrics, signature, model path)
    versions/   one row per (name, version) of a three-part model name
    aliases/    alias change log; per (name, alias) the highest ``seq`` is in force
    models/<run_id>/   saved ``PipelineModel`` of a run

Records are tiny and written with ``mode("append")``, so readers in any
Spark application that can see ``root`` agree on the current state. One
publisher per model name at a time is assumed: version and sequence numbers
are taken as ``max + 1`` when a record is appended.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farelane.session import join_path, path_exists, small_table

RUNS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("experiment", StringType()),
        StructField("started_at", TimestampNTZType()),
        StructField("ended_at", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("params", MapType(StringType(), StringType())),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("signature", StringType()),
        StructField("model_path", StringType()),
    ]
)
VERSIONS_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("version", LongType()),
        StructField("run_id", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("status", StringType()),
    ]
)
ALIASES_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("alias", StringType()),
        StructField("version", LongType()),
        StructField("seq", LongType()),
        StructField("set_at", TimestampNTZType()),
    ]
)

_NAME = re.compile(r"^[^.]+\.[^.]+\.[^.]+$")
_URI_VERSION = r"^models:/([^@/]*)/([0-9]+)$"
_URI_ALIAS = r"^models:/([^@/]*)@([^@/]+)$"


class RegistryError(ValueError):
    """A model reference that cannot be published, promoted or resolved; ``code`` says why."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


def check_model_name(name: str) -> str:
    if not isinstance(name, str) or not _NAME.match(name):
        raise RegistryError("bad_name", f"{name!r} is not a three-part name catalog.schema.model")
    return name


def alias_in_force(aliases: DataFrame) -> DataFrame:
    """Per (name, alias): the change with the highest seq; identical repeated rows count once."""
    latest = F.max_by(F.struct("version", "seq", "set_at"), "seq")
    return (
        aliases.dropDuplicates()
        .groupBy("name", "alias")
        .agg(latest.alias("c"))
        .select("name", "alias", F.col("c.version").alias("version"), F.col("c.seq").alias("seq"), F.col("c.set_at").alias("set_at"))
    )


def resolve_uri_frame(uris: DataFrame, versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve a column ``uri`` of model URIs to (name, version, error) with Spark joins.

    Forms: ``models:/<name>/<version>`` and ``models:/<name>@<alias>``. The
    error is the first of bad_uri, bad_name, unknown_name, unknown_alias,
    alias_removed, unknown_version, version_not_ready that applies.
    """
    u = F.col("uri")
    by_version = u.rlike(_URI_VERSION)
    by_alias = u.rlike(_URI_ALIAS)
    parsed = uris.select(
        "uri",
        F.when(by_version, F.regexp_extract(u, _URI_VERSION, 1))
        .when(by_alias, F.regexp_extract(u, _URI_ALIAS, 1))
        .alias("name"),
        F.when(by_version, F.regexp_extract(u, _URI_VERSION, 2).try_cast("long")).alias("asked_version"),
        F.when(by_alias, F.regexp_extract(u, _URI_ALIAS, 2)).alias("alias"),
    )
    names = versions.select("name").distinct().withColumn("known_name", F.lit(True))
    forced = alias_in_force(aliases).select(
        "name", "alias", F.col("version").alias("alias_version"), F.lit(True).alias("known_alias")
    )
    vers = versions.dropDuplicates(["name", "version"]).select(
        "name", F.col("version").alias("v"), F.col("status").alias("v_status")
    )
    j = (
        parsed.join(names, "name", "left")
        .join(forced, ["name", "alias"], "left")
        .withColumn("version", F.coalesce("asked_version", "alias_version"))
        .join(
            vers.withColumnRenamed("name", "v_name"),
            (F.col("name") == F.col("v_name")) & (F.col("version") == F.col("v")),
            "left",
        )
    )
    error = (
        F.when(F.col("name").isNull(), F.lit("bad_uri"))
        .when(~F.col("name").rlike(_NAME.pattern), F.lit("bad_name"))
        .when(F.col("known_name").isNull(), F.lit("unknown_name"))
        .when(F.col("alias").isNotNull() & F.col("known_alias").isNull(), F.lit("unknown_alias"))
        .when(F.col("alias").isNotNull() & F.col("alias_version").isNull(), F.lit("alias_removed"))
        .when(F.col("v").isNull(), F.lit("unknown_version"))
        .when(F.col("v_status") != F.lit("READY"), F.lit("version_not_ready"))
    )
    return j.select("uri", "name", F.col("version").cast("long").alias("version"), error.alias("error"))


@dataclass(frozen=True)
class ResolvedModel:
    uri: str
    name: str
    version: int
    run_id: str
    model_path: str
    signature: str | None = None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Registry:
    """Training runs, model versions and aliases stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- storage -----------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        path = self._path(table)
        if not self._exists(path):
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _append(self, table: str, rows: list[tuple], schema: StructType) -> None:
        small_table(self.spark, rows, schema).coalesce(1).write.mode("append").parquet(self._path(table))

    def runs(self) -> DataFrame:
        return self._read("runs", RUNS_SCHEMA)

    def versions(self) -> DataFrame:
        return self._read("versions", VERSIONS_SCHEMA)

    def aliases(self) -> DataFrame:
        return self._read("aliases", ALIASES_SCHEMA)

    def model_location(self, model_path: str) -> str:
        """Absolute location of a run's saved model; relative paths are under the root."""
        if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", model_path) or model_path.startswith("/"):
            return model_path
        return self._path(model_path)

    def seed(self, runs: DataFrame | None = None, versions: DataFrame | None = None, aliases: DataFrame | None = None) -> "Registry":
        """Copy existing records (for example an exported registry) into this root."""
        for table, df, schema in (("runs", runs, RUNS_SCHEMA), ("versions", versions, VERSIONS_SCHEMA), ("aliases", aliases, ALIASES_SCHEMA)):
            if df is not None:
                df.select([F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("append").parquet(self._path(table))
        return self

    # -- writes ------------------------------------------------------------
    def record_run(
        self,
        run_id: str,
        experiment: str,
        started_at: dt.datetime,
        params: dict[str, str],
        metrics: dict[str, float],
        signature: str,
        model_path: str | None,
        status: str = "FINISHED",
    ) -> None:
        row = (run_id, experiment, started_at, _now(), status, params, metrics, signature, model_path)
        self._append("runs", [row], RUNS_SCHEMA)

    def next_version(self, name: str) -> int:
        top = self.versions().where(F.col("name") == F.lit(name)).agg(F.max("version")).first()[0]
        return 1 if top is None else int(top) + 1

    def publish(self, run_id: str, name: str) -> tuple[str, int, str]:
        """Register a finished run's saved model as the next version of ``name``."""
        check_model_name(name)
        run = (
            self.runs()
            .where(F.col("run_id") == F.lit(run_id))
            .select("status", "model_path")
            .limit(2)
            .collect()
        )
        if not run:
            raise RegistryError("unknown_run", f"no run {run_id!r}")
        if run[0]["status"] != "FINISHED" or run[0]["model_path"] is None:
            raise RegistryError("run_not_finished", f"run {run_id!r} has status {run[0]['status']} and no usable model")
        location = self.model_location(run[0]["model_path"])
        if not self._exists(location):
            raise RegistryError("no_model", f"run {run_id!r}: saved model {location} does not exist")
        version = self.next_version(name)
        self._append("versions", [(name, version, run_id, _now(), "READY")], VERSIONS_SCHEMA)
        return name, version, run_id

    def set_alias(self, name: str, alias: str, version: int) -> tuple[str, str, int, int]:
        """Point ``alias`` of ``name`` at a READY version by appending a change."""
        ready = (
            self.versions()
            .where((F.col("name") == F.lit(name)) & (F.col("version") == F.lit(version)) & (F.col("status") == F.lit("READY")))
            .limit(1)
            .count()
        )
        if not ready:
            raise RegistryError("unknown_version", f"{name} has no READY version {version}")
        top = self.aliases().agg(F.max("seq")).first()[0]
        seq = 1 if top is None else int(top) + 1
        self._append("aliases", [(name, alias, int(version), seq, _now())], ALIASES_SCHEMA)
        return name, alias, int(version), seq

    def rollback_alias(self, name: str, alias: str) -> tuple[str, str, int, int]:
        """Point ``alias`` back at the version it had before its latest change, by appending a change."""
        log = self.aliases().where((F.col("name") == F.lit(name)) & (F.col("alias") == F.lit(alias)))
        latest = log.select("seq", "version").distinct().orderBy(F.desc("seq")).limit(2).collect()
        if len(latest) < 2 or latest[1]["version"] is None:
            raise RegistryError("no_earlier_version", f"{name}@{alias} has no earlier version to return to")
        return self.set_alias(name, alias, latest[1]["version"])

    # -- reads -------------------------------------------------------------
    def resolve_frame(self, uris: list[str]) -> DataFrame:
        frame = small_table(self.spark, [(u,) for u in uris], "uri string")
        return resolve_uri_frame(frame, self.versions(), self.aliases())

    def resolve(self, uri: str) -> ResolvedModel:
        """Pin a URI to one version, once, on the Spark driver; fails before any row is scored."""
        row = self.resolve_frame([uri]).first()
        if row["error"] is not None:
            raise RegistryError(row["error"], f"cannot resolve {uri!r}")
        run = (
            self.versions()
            .where((F.col("name") == F.lit(row["name"])) & (F.col("version") == F.lit(row["version"])))
            .select("run_id")
            .join(self.runs().select("run_id", "model_path", "signature"), "run_id", "left")
            .first()
        )
        if run is None or run["model_path"] is None:
            raise RegistryError("no_model", f"{uri} has no saved model")
        location = self.model_location(run["model_path"])
        if not self._exists(location):
            raise RegistryError("no_model", f"{uri}: saved model {location} does not exist")
        return ResolvedModel(uri, row["name"], int(row["version"]), run["run_id"], location, run["signature"])

    def load(self, uri: str):
        from pyspark.ml import PipelineModel

        resolved = self.resolve(uri)
        return resolved, PipelineModel.load(resolved.model_path)


def model_uri(name: str, version: int | None = None, alias: str | None = None) -> str:
    if (version is None) == (alias is None):
        raise ValueError("give exactly one of version and alias")
    return f"models:/{name}/{version}" if version is not None else f"models:/{name}@{alias}"
