"""Jobs over registry records: runs, versions and the alias change log.

The record tables are small, but every job is still a DataFrame plan
(joins, aggregates, windows over (name, alias) groups), so it runs the same
way against a registry of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelane.registry.store import Registry, RegistryError, alias_in_force, check_model_name, resolve_uri_frame
from farelane.session import small_table, table_path


def runs(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "model_runs"))


def versions(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "model_versions"))


def aliases(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "model_aliases"))


def _usable(forced: DataFrame, vers: DataFrame) -> DataFrame:
    ready = vers.where(F.col("status") == "READY").select("name", "version").distinct().withColumn("ready", F.lit(True))
    return forced.join(ready, ["name", "version"], "left").withColumn(
        "usable", F.col("version").isNotNull() & F.coalesce(F.col("ready"), F.lit(False))
    )


def resolve_alias(spark: SparkSession, base: str) -> DataFrame:
    """Per (name, alias): the version in force, its seq, and whether that version is READY."""
    forced = alias_in_force(aliases(spark, base))
    return _usable(forced, versions(spark, base)).select("name", "alias", "version", "seq", "usable")


def alias_history(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct alias change with the version of the previous change for the same alias."""
    a = aliases(spark, base).dropDuplicates()
    w = Window.partitionBy("name", "alias").orderBy("seq")
    return a.select("name", "alias", "seq", "version", F.lag("version").over(w).alias("previous_version"), "set_at")


def latest_version_per_model(spark: SparkSession, base: str) -> DataFrame:
    v = versions(spark, base)
    return (
        v.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max("version").alias("latest_version"),
            F.max(F.when(F.col("status") == "READY", F.col("version"))).alias("latest_ready_version"),
        )
        .withColumn("next_version", F.col("latest_version") + 1)
    )


def run_leaderboard(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The ``top`` finished runs with the lowest training RMSE per experiment."""
    r = runs(spark, base).where((F.col("status") == "FINISHED") & F.map_contains_key("metrics", "training_rmse"))
    r = r.withColumn("training_rmse", F.col("metrics")["training_rmse"])
    w = Window.partitionBy("experiment").orderBy(F.col("training_rmse").asc(), F.col("run_id").asc())
    return (
        r.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "experiment",
            F.col("rank").cast("int"),
            "run_id",
            "training_rmse",
            F.col("params")["max_depth"].alias("max_depth"),
            F.col("params")["n_estimators"].alias("n_estimators"),
        )
    )


def registry_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Records that break the chain alias -> version -> finished run."""
    r = runs(spark, base).select("run_id", F.col("status").alias("run_status"))
    v = versions(spark, base).dropDuplicates(["name", "version"])
    vr = v.join(r, "run_id", "left")
    no_run = vr.where(F.col("run_status").isNull()).select(
        F.lit("version_without_run").alias("issue"), "name", "version", F.lit(None).cast("string").alias("alias"), "run_id"
    )
    unfinished = vr.where(F.col("run_status").isNotNull() & (F.col("run_status") != "FINISHED")).select(
        F.lit("version_run_not_finished").alias("issue"), "name", "version", F.lit(None).cast("string").alias("alias"), "run_id"
    )
    forced = alias_in_force(aliases(spark, base)).where(F.col("version").isNotNull())
    fv = forced.join(v.select("name", "version", F.col("status").alias("v_status"), F.col("run_id")), ["name", "version"], "left")
    missing = fv.where(F.col("v_status").isNull()).select(
        F.lit("alias_to_missing_version").alias("issue"), "name", "version", "alias", F.lit(None).cast("string").alias("run_id")
    )
    unready = fv.where(F.col("v_status").isNotNull() & (F.col("v_status") != "READY")).select(
        F.lit("alias_to_unready_version").alias("issue"), "name", "version", "alias", "run_id"
    )
    return no_run.unionByName(unfinished).unionByName(missing).unionByName(unready)


def model_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Each alias in force followed to its version, run and experiment."""
    forced = alias_in_force(aliases(spark, base)).where(F.col("version").isNotNull())
    v = versions(spark, base).dropDuplicates(["name", "version"]).select("name", "version", "run_id")
    r = runs(spark, base).select(
        "run_id",
        "experiment",
        "status",
        "model_path",
        F.col("params")["n_estimators"].alias("n_estimators"),
        F.col("metrics")["training_rmse"].alias("training_rmse"),
    )
    return (
        forced.join(v, ["name", "version"], "left")
        .join(r, "run_id", "left")
        .select("name", "alias", "version", "run_id", "experiment", "status", "model_path", "n_estimators", "training_rmse")
    )


def default_uris(spark: SparkSession, base: str) -> DataFrame:
    """A URI per version and per alias in the records, plus malformed and unknown ones."""
    v = versions(spark, base).select(F.concat(F.lit("models:/"), "name", F.lit("/"), F.col("version").cast("string")).alias("uri"))
    a = aliases(spark, base).select(F.concat(F.lit("models:/"), "name", F.lit("@"), "alias").alias("uri"))
    first = versions(spark, base).agg(F.min("name").alias("name")).where("name is not null")
    unknown = first.select(F.explode(F.array(F.concat(F.lit("models:/"), "name", F.lit("/999999")), F.concat(F.lit("models:/"), "name", F.lit("@NoSuchAlias")))).alias("uri"))
    malformed = spark.createDataFrame([("not-a-uri",), ("models:/two.parts@Champion",), ("models:/no.such.model/1",)], "uri string")
    return v.unionByName(a).unionByName(unknown).unionByName(malformed).distinct()


def resolve_model_uri(spark: SparkSession, base: str, uris: list[str] | None = None) -> DataFrame:
    """Each URI resolved to a version, or the first reason it cannot be."""
    frame = default_uris(spark, base) if uris is None else small_table(spark, [(u,) for u in uris], "uri string")
    return resolve_uri_frame(frame, versions(spark, base), aliases(spark, base))


def run_params_long(spark: SparkSession, base: str) -> DataFrame:
    r = runs(spark, base)
    params = r.select("run_id", F.explode("params").alias("key", "text_value")).select(
        "run_id", F.lit("param").alias("kind"), "key", "text_value", F.lit(None).cast("double").alias("num_value")
    )
    metrics = r.select("run_id", F.explode("metrics").alias("key", "num_value")).select(
        "run_id", F.lit("metric").alias("kind"), "key", F.lit(None).cast("string").alias("text_value"), "num_value"
    )
    return params.unionByName(metrics)


def experiment_summary(spark: SparkSession, base: str) -> DataFrame:
    r = runs(spark, base)
    status = F.col("status")

    def n(s: str):
        return F.count(F.when(status == s, F.lit(1)))

    return r.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        n("FINISHED").alias("finished"),
        n("FAILED").alias("failed"),
        n("RUNNING").alias("running"),
        n("KILLED").alias("killed"),
        F.min(F.when(status == "FINISHED", F.col("metrics")["training_rmse"])).alias("best_rmse"),
        F.max("started_at").alias("last_started_at"),
    )


def copy_registry(spark: SparkSession, base: str, root: str) -> Registry:
    """A registry under ``root`` holding the records of ``base``'s model tables."""
    return Registry(spark, root).seed(runs(spark, base), versions(spark, base), aliases(spark, base))


def publish_model_version(spark: SparkSession, registry: Registry, run_id: str, name: str) -> DataFrame:
    """Append the next version of ``name`` for a finished run; returns the new (name, version, run_id)."""
    check_model_name(name)
    row = registry.publish(run_id, name)
    return small_table(spark, [row], "name string, version bigint, run_id string")


def promote_alias(spark: SparkSession, registry: Registry, name: str, alias: str, version: int) -> DataFrame:
    """Append an alias change pointing ``alias`` of ``name`` at a READY version."""
    row = registry.set_alias(name, alias, version)
    return small_table(spark, [row], "name string, alias string, version bigint, seq bigint")


def alias_rollback(spark: SparkSession, registry: Registry, name: str, alias: str) -> DataFrame:
    """Append the alias change that undoes the latest one, and return it."""
    row = registry.rollback_alias(name, alias)
    return small_table(spark, [row], "name string, alias string, version bigint, seq bigint")


__all__ = [
    "RegistryError",
    "alias_history",
    "alias_rollback",
    "copy_registry",
    "experiment_summary",
    "latest_version_per_model",
    "model_lineage",
    "promote_alias",
    "publish_model_version",
    "registry_integrity_check",
    "resolve_alias",
    "resolve_model_uri",
    "run_leaderboard",
    "run_params_long",
]


# -- reference SQL ---------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect) over the record tables
# registered as views under their names; the tests compare the jobs with them.

RESOLVE_ALIAS_SQL = """
WITH a AS (SELECT DISTINCT * FROM model_aliases),
forced AS (
  SELECT name, alias, version, seq FROM a
  QUALIFY row_number() OVER (PARTITION BY name, alias ORDER BY seq DESC) = 1
)
SELECT f.name, f.alias, f.version, f.seq,
       f.version IS NOT NULL AND EXISTS (
         SELECT 1 FROM model_versions v WHERE v.name = f.name AND v.version = f.version AND v.status = 'READY'
       ) AS usable
FROM forced f
"""

ALIAS_HISTORY_SQL = """
WITH a AS (SELECT DISTINCT * FROM model_aliases)
SELECT name, alias, seq, version,
       lag(version) OVER (PARTITION BY name, alias ORDER BY seq) AS previous_version, set_at
FROM a
"""

LATEST_VERSION_PER_MODEL_SQL = """
SELECT name, count(*) AS versions, max(version) AS latest_version,
       max(version) FILTER (WHERE status = 'READY') AS latest_ready_version,
       max(version) + 1 AS next_version
FROM model_versions GROUP BY name
"""

RUN_LEADERBOARD_SQL = """
WITH c AS (
  SELECT experiment, run_id, metrics['training_rmse'] AS training_rmse,
         params['max_depth'] AS max_depth, params['n_estimators'] AS n_estimators
  FROM model_runs
  WHERE status = 'FINISHED' AND map_contains(metrics, 'training_rmse')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY training_rmse, run_id) AS rank FROM c
)
SELECT experiment, CAST(rank AS INTEGER) AS rank, run_id, training_rmse, max_depth, n_estimators
FROM r WHERE rank <= 3
"""

EXPERIMENT_SUMMARY_SQL = """
SELECT experiment, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       count(*) FILTER (WHERE status = 'KILLED') AS killed,
       min(metrics['training_rmse']) FILTER (WHERE status = 'FINISHED') AS best_rmse,
       max(started_at) AS last_started_at
FROM model_runs GROUP BY experiment
"""
