"""Where the lake writes, and the limits that steer physical plans.

All locations come from the Spark session so that a cluster job writes to
the shared storage its operators configured:

* ``spark.ledgerlake.lakeRoot`` names the lake (Silver, quarantine, audit,
  Gold, manifests, stream checkpoints). Set it for a lake that outlives one
  application. When unset, each application gets its own lake in a folder
  under ``spark.checkpoint.dir``, the shared folder the cluster already
  names for reliable checkpoints.
* ``spark.ledgerlake.broadcastLimitBytes`` caps the measured size of a side
  that may be broadcast (default 64 MiB). Larger sides take a shuffle join.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.ledgerlake.lakeRoot"
BROADCAST_LIMIT_CONF = "spark.ledgerlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder for the lake's tables"
        )
    return f"{base.rstrip('/')}/ledgerlake/{spark.sparkContext.applicationId}"


def lake_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A location in the lake for data derived from ``source_dir``.

    Each input folder gets its own lake, so runs over different inputs never
    overwrite each other's tables.
    """
    source = source_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]+", "_", source.split("/")[-1]) or "default"
    # Folders in different places may share their last name.
    tag = f"{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return "/".join([lake_root(spark), tag, *parts])


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))
