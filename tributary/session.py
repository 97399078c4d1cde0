"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private temporary folder, so that
tests and notebooks on one machine work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private folder only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Workspace:
    """A database of its own, stored under the checkpoint root, for one run of a job."""

    database: str
    location: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"


def new_workspace(spark: SparkSession, label: str = "lake") -> Workspace:
    """Create a uniquely named database whose tables live under the checkpoint root."""
    location = fresh_path(spark, label)
    database = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return Workspace(database, location)


def table_path(data_dir: str, name: str) -> str:
    """Path of one of the input tables stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read an input table stored as one Parquet dataset per table."""
    return spark.read.parquet(table_path(data_dir, name))
