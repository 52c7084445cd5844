"""Session helpers: table locations and shared scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder that stores one ``<name>.parquet`` per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A few rows that are known on the Spark driver, as a table whose plan holds them.

    Reading it starts no Python workers. ``createDataFrame`` on a list deals the rows to one
    partition for each core, and each of these starts a worker.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    kinds = to_arrow_schema(schema)
    plain = lambda value: list(value.items()) if isinstance(value, dict) else value
    columns = [pa.array([plain(row[i]) for row in rows], kind) for i, kind in enumerate(kinds.types)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=kinds), schema)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session. Where it is unset, a session on one
    machine gets a fresh temporary folder; on a cluster that is an error, as
    executors would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="farelane-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_name(label: str) -> str:
    """A folder name that no other run uses."""
    return f"{label}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return join_path(checkpoint_dir(spark), scratch_name(label))


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))
