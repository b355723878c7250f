"""Arrival-driven refresh: landing files as a stream, Silver rebuilt per affected entity.

Each micro-batch of newly listed landing files is gated and routed; the
valid files that are the newest for their destination are loaded into the
stream's Bronze area (one partition per batch; a newer file replaces
the rows of an older one when they are read), and Silver, quarantine and audit are
rebuilt for the entities that received files. Silver is not append-only —
a key arriving again in a later file retracts its Silver row — so each
affected entity is re-validated from its whole Bronze rather than by
streaming state.

Guarantees:

* the checkpoint records which source files were processed, so a restart
  after a stop processes no file twice;
* a batch's run id is derived from its batch id, and quarantine and audit
  are written with dynamic partition overwrite, so a re-executed batch
  replaces its own rows;
* entities that never receive a file are validated once from their
  existing Bronze, so the final audit covers all entities and equals one
  batch run over the same inputs;
* Gold is rebuilt from Silver once all waiting files are in.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.contracts import ENTITIES
from ledgerlake.operators import gate
from ledgerlake.operators.classify import AUDIT_COUNTS
from ledgerlake.plans.gold import build_gold
from ledgerlake.plans.landing import accepted_bronze_rows, read_loaded, write_loaded
from ledgerlake.plans.validation import LakeLayout, Run, layout, validate_frame
from ledgerlake.sources.sinks import read_back, write_run_partitions
from ledgerlake.sources.tables import LANDING_SCHEMA, read_bronze, stream_table

LOADED_SCHEMA = T.StructType(
    [
        T.StructField("destination", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("loaded_path", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def landing_stream(spark: SparkSession, base_dir: str, table: str = "landing_files") -> DataFrame:
    """The landing listing as a file-source stream over a table of ``base_dir``.

    All that waits comes in one batch: each batch validates its entities from their whole Bronze.
    """
    return stream_table(spark, base_dir, table, LANDING_SCHEMA)


class ArrivalRefresh:
    """foreachBatch handler holding the stream's lake layout and input folder."""

    def __init__(self, spark: SparkSession, base_dir: str, lake: LakeLayout):
        self.spark = spark
        self.base_dir = base_dir
        self.lake = lake

    @property
    def loaded_manifest(self) -> str:
        return self.lake.table("manifest", "loaded")

    def loaded_path(self, entity: str) -> str:
        return self.lake.table("bronze_loaded", entity)

    def bronze(self, entity: str) -> DataFrame:
        loaded = read_loaded(self.spark, self.loaded_path(entity), entity)
        return read_bronze(self.spark, self.base_dir, entity).unionByName(loaded)

    def _previous_loads(self, batch_id: int) -> DataFrame | None:
        """The newest load of each destination by other batches; a batch that runs again must not see its own."""
        try:
            stored = self.spark.read.schema(LOADED_SCHEMA).parquet(self.loaded_manifest)
            stored.limit(1).count()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
        return stored.where(F.col("batch") != batch_id).groupBy("destination").agg(
            F.max(F.struct("loaded_at", "loaded_path")).alias("_prev")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run = Run(f"BATCH-{batch_id:012d}", datetime.now(timezone.utc))
        routed = gate.routes(gate.verdicts(batch))
        winners = routed.where(F.col("valid") & F.col("kept"))
        previous = self._previous_loads(batch_id)
        if previous is not None:
            # A file replaces an earlier load of its destination only when it is newer.
            winners = winners.join(previous, "destination", "left").where(
                F.col("_prev").isNull()
                | (F.struct(F.col("modified_at").alias("loaded_at"), F.col("path").alias("loaded_path")) > F.col("_prev"))
            ).drop("_prev")
        winners = winners.persist(StorageLevel.MEMORY_AND_DISK)
        affected = [r["entity"] for r in winners.select("entity").distinct().collect()]
        for entity in affected:
            write_loaded(accepted_bronze_rows(winners, entity), self.loaded_path(entity), run.run_id)
        manifest = winners.select(
            "destination", F.col("modified_at").alias("loaded_at"), F.col("path").alias("loaded_path"), "entity",
            F.lit(batch_id).cast("long").alias("batch"),
        )
        write_run_partitions(manifest, self.loaded_manifest, ("batch",))
        for c in ENTITIES:
            if c.entity in affected:
                validate_frame(self.bronze(c.entity), c, self.lake, run)
        winners.unpersist()

    def validate_untouched(self) -> None:
        """Validate entities that no batch has validated yet, from their existing Bronze."""
        done = set()
        try:
            done = {r["entity"] for r in read_back(self.spark, self.lake.audit).select("entity").distinct().collect()}
        except Exception as err:
            if not ("PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)):
                raise
        run = Run("INITIAL", datetime.now(timezone.utc))
        for c in ENTITIES:
            if c.entity not in done:
                validate_frame(self.bronze(c.entity), c, self.lake, run)

    def latest_audit(self) -> DataFrame:
        audit = read_back(self.spark, self.lake.audit)
        latest = audit.groupBy("entity").agg(
            F.max_by(F.struct(*AUDIT_COUNTS), F.struct("audit_timestamp", "run_id")).alias("a")
        )
        return latest.select("entity", *[F.col(f"a.{k}").alias(k) for k in AUDIT_COUNTS])


def run_arrival_refresh(spark: SparkSession, base_dir: str, source: DataFrame, lake: LakeLayout) -> DataFrame:
    handler = ArrivalRefresh(spark, base_dir, lake)
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", lake.table("checkpoints", "arrival_refresh"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    handler.validate_untouched()
    build_gold(spark, lake)
    return handler.latest_audit()


def arrival_refresh_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = LakeLayout(layout(spark, base_dir).table("streams", "arrival_refresh"))
    return run_arrival_refresh(spark, base_dir, landing_stream(spark, base_dir), lake)
