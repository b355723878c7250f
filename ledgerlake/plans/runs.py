"""Whole-pipeline runs: gate, load, validate, publish, register, and audit the run.

A run checks every entity's columns before its first write and stops at
the first failure. It appends one row to the run audit table whether it
succeeds or fails, so every attempt leaves a trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.contracts import ENTITIES
from ledgerlake.operators import events as ev
from ledgerlake.operators import gate
from ledgerlake.plans.gold import build_gold, register_gold
from ledgerlake.plans.landing import gate_landing, load_routed
from ledgerlake.plans.validation import LakeLayout, Run, layout, run_validation
from ledgerlake.sources.sinks import read_back, write_run_partitions
from ledgerlake.sources.tables import read_bronze, read_events, read_landing

RUN_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("files_seen", T.LongType()),
        T.StructField("files_accepted", T.LongType()),
        T.StructField("files_rejected", T.LongType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("silver_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
    ]
)


def _route_manifest(routed: DataFrame, lake: LakeLayout, run: Run) -> dict[str, int]:
    """Write this run's route manifest and return its file counts (one aggregate)."""
    manifest = routed.select(
        "path", "entity", "valid", "errors", "destination", "kept", "modified_at", F.lit(run.run_id).alias("run_id")
    )
    write_run_partitions(manifest, lake.table("manifest", "routes"), ("run_id",))
    stored = read_back(manifest.sparkSession, lake.table("manifest", "routes")).where(F.col("run_id") == run.run_id)
    row = stored.agg(
        F.count(F.lit(1)).alias("seen"),
        F.count_if(F.col("valid") & F.col("kept")).alias("accepted"),
        F.count_if(~F.col("valid")).alias("rejected"),
    ).first()
    return {"seen": row["seen"], "accepted": row["accepted"], "rejected": row["rejected"]}


def _append_run(spark: SparkSession, lake: LakeLayout, run: Run, status: str, files: dict[str, int],
                counts: dict[str, dict[str, int]]) -> DataFrame:
    source = sum(v["source_count"] for v in counts.values())
    silver = sum(v["silver_count"] for v in counts.values())
    row = (run.run_id, status, files.get("seen", 0), files.get("accepted", 0), files.get("rejected", 0),
           source, silver, source - silver)
    path = lake.table("audit", "runs")
    write_run_partitions(spark.createDataFrame([row], RUN_AUDIT_SCHEMA), path, ("run_id",), rebalance=False)
    return read_back(spark, path).where(F.col("run_id") == run.run_id).select(*RUN_AUDIT_SCHEMA.names)


def check_headers(spark: SparkSession, base_dir: str) -> None:
    """Open every Bronze table, which checks its columns, before anything is written."""
    for c in ENTITIES:
        read_bronze(spark, base_dir, c.entity)


def run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate all landing files, load accepted ones, validate every entity; record the run."""
    lake = layout(spark, base_dir)
    run = Run.start()
    files: dict[str, int] = {}
    counts: dict[str, dict[str, int]] = {}
    try:
        check_headers(spark, base_dir)
        routed = gate.routes(gate_landing(read_landing(spark, base_dir))).persist()
        files = _route_manifest(routed, lake, run)
        bronze = load_routed(spark, base_dir, routed, lake, scope="run")
        routed.unpersist()
        counts = run_validation(spark, bronze, lake, run)
    except Exception:
        _append_run(spark, lake, run, "FAILED", files, counts)
        raise
    return _append_run(spark, lake, run, "SUCCEEDED", files, counts)


def end_to_end_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported files are gated, routed and loaded; then Silver, Gold and the catalog."""
    lake = layout(spark, base_dir)
    run = Run.start()
    files: dict[str, int] = {}
    counts: dict[str, dict[str, int]] = {}
    try:
        check_headers(spark, base_dir)
        reported = ev.decode_notifications(read_events(spark, base_dir)).select(F.col("key").alias("path")).distinct()
        landing = read_landing(spark, base_dir).join(reported, "path", "left_semi")
        routed = gate.routes(gate_landing(landing)).persist()
        files = _route_manifest(routed, lake, run)
        accepted = routed.where(F.col("valid") & F.col("kept")).groupBy("entity").agg(
            F.count(F.lit(1)).alias("files_accepted"))
        accepted = accepted.persist()
        accepted.count()
        bronze = load_routed(spark, base_dir, routed, lake, scope="reported")
        routed.unpersist()
        counts = run_validation(spark, bronze, lake, run)
        tables = build_gold(spark, lake)
        register_gold(spark, lake, tables).collect()
    except Exception:
        _append_run(spark, lake, run, "FAILED", files, counts)
        raise
    _append_run(spark, lake, run, "SUCCEEDED", files, counts)
    rows = []
    for c in ENTITIES:
        k = counts[c.entity]
        gold_rows = read_back(spark, lake.gold(c.gold_table)).count()
        rows.append((c.entity, k["source_count"], k["silver_count"], k["source_count"] - k["silver_count"], gold_rows))
    schema = T.StructType(
        [T.StructField("entity", T.StringType())]
        + [T.StructField(n, T.LongType()) for n in ("bronze_rows", "silver_rows", "quarantined_rows", "gold_rows")]
    )
    per_entity = spark.createDataFrame(rows, schema)
    return per_entity.join(accepted, "entity", "left").select(
        "entity", F.coalesce("files_accepted", F.lit(0)).cast("long").alias("files_accepted"),
        "bronze_rows", "silver_rows", "quarantined_rows", "gold_rows",
    )
