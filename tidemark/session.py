"""Where jobs keep intermediate and destination tables.

Jobs write only under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage that every executor can reach).  Without it they fall back to
the session's warehouse directory, unless that is a local folder on a cluster.
Each run takes a fresh sub-folder, so runs never interfere and nothing outside the
run's own folder is removed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from tidemark.sinks.warehouse import Warehouse


def _refuse_local_folder(root: str, master: str) -> None:
    """On a cluster, a folder of one machine can't hold what all executors read and write."""
    one_machine = master == "local" or master.startswith("local[")
    if not one_machine and (root.startswith("file:") or "://" not in root):
        raise ValueError(f"set spark.checkpoint.dir to storage that all executors share: {root} may be a local folder")


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        _refuse_local_folder(root, spark.sparkContext.master)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the session's checkpoint
    folder if it has one, otherwise use the shared root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/tidemark-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_warehouse(spark: SparkSession, label: str, **writer) -> Warehouse:
    """A new, empty destination namespace for one run of a job; ``writer`` may
    name the file format (``fmt``) and its ``options``."""
    run = uuid.uuid4().hex[:12]
    name = "tidemark_" + re.sub(r"[^a-z0-9_]", "_", label.lower()) + "_" + run
    return Warehouse(spark, name, f"{shared_root(spark)}/tidemark-runs/{name}", **writer)
