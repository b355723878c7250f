"""Publish Silver as one set: all five tables and their audit rows switch together.

A run writes its Silver tables into a folder of its own, and its audit and quarantine rows into
partitions of its own. None of it shows until the run commits. A run that stops can be started
again under the same id: it writes the same partitions once more and adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.contracts import ENTITIES, Contract
from ledgerlake.operators import gate, marts
from ledgerlake.operators.classify import REASON, look_up, sized_broadcast
from ledgerlake.plans.landing import accepted_bronze_rows, gate_landing, load_landing
from ledgerlake.plans.validation import LakeLayout, Run, layout, validate_frame
from ledgerlake.sources.commits import commit, commits, current_folders
from ledgerlake.sources.sinks import read_back, read_or_empty, write_snapshot
from ledgerlake.sources.tables import read_bronze, read_table


@dataclass(frozen=True)
class RunLayout(LakeLayout):
    """A lake whose Silver tables lie in the folder of one run."""

    run_id: str

    def silver(self, entity: str) -> str:
        return f"{self.root}/runs/{self.run_id}/silver/{entity}"


def _log(lake: LakeLayout) -> str:
    return lake.table("published_silver")


def write_run(bronze: dict[str, DataFrame], lake: LakeLayout, run: Run, entities: tuple[Contract, ...] = ENTITIES,
              outcomes: str | None = None) -> None:
    """Validate entities into the run's own tables, without showing them to readers."""
    for c in entities:
        validate_frame(bronze[c.entity], c, RunLayout(lake.root, run.run_id), run, outcomes=outcomes)


def publish_run(spark: SparkSession, bronze: dict[str, DataFrame], lake: LakeLayout, run: Run,
                outcomes: str | None = None) -> None:
    """Validate all entities, then switch readers to them at once."""
    write_run(bronze, lake, run, outcomes=outcomes)
    tables = RunLayout(lake.root, run.run_id)
    commit(spark, _log(lake), run.run_id, {c.entity: tables.silver(c.entity) for c in ENTITIES})


def published_silver(spark: SparkSession, lake: LakeLayout) -> dict[str, DataFrame]:
    """The Silver tables of the last run that committed."""
    return {entity: read_back(spark, folder) for entity, folder in current_folders(spark, _log(lake)).items()}


def published_audit(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Audit rows of all runs that committed."""
    done = commits(spark, _log(lake)).select("run_id").distinct()
    return read_back(spark, lake.audit).join(done, "run_id", "left_semi")


def _readers_view(spark: SparkSession, lake: LakeLayout, stage: str) -> list[tuple[str, str, int, int]]:
    audits = {r["entity"]: r["count"] for r in published_audit(spark, lake).groupBy("entity").count().collect()}
    return [(stage, e, table.count(), audits.get(e, 0)) for e, table in published_silver(spark, lake).items()]


def silver_atomic_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """What readers find after a run, while the next one lies broken off, and after its restart.

    The first run validates Bronze, the second one Bronze with the landing files loaded. The second
    stops after its transaction table and is then started again. One row per ``stage`` and ``entity``
    with the Silver and audit rows that are published.
    """
    lake = LakeLayout(layout(spark, base_dir).table("atomic", Run.start().run_id))
    bronze = {c.entity: read_bronze(spark, base_dir, c.entity) for c in ENTITIES}
    publish_run(spark, bronze, lake, Run.start())
    views = _readers_view(spark, lake, "first")

    grown, second = load_landing(spark, base_dir, lake), Run.start()
    names = [c.entity for c in ENTITIES]
    write_run(grown, lake, second, ENTITIES[: names.index("transaction") + 1])
    views += _readers_view(spark, lake, "stopped")
    publish_run(spark, grown, lake, second)
    views += _readers_view(spark, lake, "finished")
    return spark.createDataFrame(views, "stage string, entity string, silver_rows long, audit_rows long")


def gold_from_silver(spark: SparkSession, silver: dict[str, DataFrame], lake: LakeLayout) -> DataFrame:
    """Write every Gold table from stored Silver tables.

    One row per table: ``silver_rows``, ``gold_rows`` as read back, and ``changed_rows``, the rows that the
    clean-up changed. Rows are counted and compared while they are written.
    """
    counts = []
    for c in ENTITIES:
        rows = marts.gold_projection(silver[c.entity].withColumn("_silver", F.struct(*c.names)), c, keep=("_silver",))
        seen = Observation(f"gold_{c.entity}")
        changed = ~F.struct(*c.names).eqNullSafe(F.col("_silver"))
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed"))
        write_snapshot(rows.select(*c.names), lake.gold(c.gold_table))
        found = seen.get
        counts.append((c.gold_table, found["rows"], read_back(spark, lake.gold(c.gold_table)).count(), found["changed"]))
    return spark.createDataFrame(counts, "table_name string, silver_rows long, gold_rows long, changed_rows long")


def gold_from_stored_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store Silver once, then publish Gold from what is stored; Bronze is not read again."""
    lake = LakeLayout(layout(spark, base_dir).table("stored_silver", Run.start().run_id))
    publish_run(spark, {c.entity: read_bronze(spark, base_dir, c.entity) for c in ENTITIES}, lake, Run.start())
    return gold_from_silver(spark, published_silver(spark, lake), lake)


def corrected_bronze(bronze: DataFrame, routed: DataFrame, entity: str) -> DataFrame:
    """Bronze with all rows of corrected source files replaced by the records of ``routed`` files.

    A corrected file that Bronze does not hold is added.
    """
    spark = bronze.sparkSession
    files = routed.where(F.col("valid") & F.col("kept") & (F.col("entity") == entity)).select(
        F.col("destination").alias("source_file")).checkpoint()
    held = files.agg(F.coalesce(F.sum(F.length("source_file") + 48), F.lit(0))).first()[0]
    kept = bronze.join(sized_broadcast(files, spark, held), "source_file", "left_anti")
    # Validation reads Bronze several times, but the corrected files are parsed only once.
    return kept.unionByName(accepted_bronze_rows(routed, entity).checkpoint())


def replay_report(outcomes: DataFrame, past: Run, replay: Run) -> DataFrame:
    """What became of each key with quarantined rows in the past run (NULL is one key).

    ``past_rows`` and ``past_reasons`` tell of the past run, ``open_rows`` counts rows that the replay
    quarantines, and ``recovered`` says that the key has reached Silver only now.
    """
    before, now = F.col("run_id") == past.run_id, F.col("run_id") == replay.run_id
    refused = F.col(REASON).isNotNull()
    return (
        outcomes.where(before | now).groupBy("entity", "key_value").agg(
            F.array_sort(F.collect_set(F.when(before, F.col(REASON)))).alias("past_reasons"),
            F.count_if(before & refused).alias("past_rows"),
            F.count_if(now & refused).alias("open_rows"),
            (F.bool_or(now & ~refused) & ~F.bool_or(before & ~refused)).alias("recovered"),
        )
        .where("past_rows > 0")
    )


def stored_outcomes(spark: SparkSession, lake: LakeLayout, past: Run, replay: Run) -> DataFrame:
    """What both runs stored of the keys that the past run quarantined: ``run_id``, ``entity``, ``key_value`` and reason."""
    found = []
    for c in ENTITIES:
        columns = [F.lit(c.entity).alias("entity"), F.col(c.key).alias("key_value"), REASON, "run_id"]
        stored = read_or_empty(spark, lake.quarantine(c.entity), f"{c.key} string, {REASON} string, run_id string")
        found.append(stored.select(*columns))
        refused = stored.where((F.col("run_id") == past.run_id) & F.col(c.key).isNotNull()).groupBy(c.key).agg(
            F.lit(1).alias("_rows"), F.lit(True).alias("_refused"))
        silver = [read_back(spark, RunLayout(lake.root, run.run_id).silver(c.entity)).select(
            c.key, F.lit(None).cast("string").alias(REASON), F.lit(run.run_id).alias("run_id")) for run in (past, replay)]
        found.append(look_up(silver[0].unionAll(silver[1]), refused, c.key, "_refused", F.lit(True)).where("_refused").select(*columns))
    return reduce(DataFrame.unionAll, found)


def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate again after sources corrected their files; report the keys that had been quarantined.

    The past run's quarantine stays. Silver becomes what a full validation of the corrected Bronze
    gives, under a run id of its own.
    """
    lake = LakeLayout(layout(spark, base_dir).table("replay", Run.start().run_id))
    past = Run.start()
    bronze = {c.entity: read_bronze(spark, base_dir, c.entity) for c in ENTITIES}
    publish_run(spark, bronze, lake, past)

    replay = Run.start()
    routed = gate.routes(gate_landing(read_table(spark, base_dir, "fixed_files"))).persist()
    corrected = {c.entity: corrected_bronze(bronze[c.entity], routed, c.entity) for c in ENTITIES}
    publish_run(spark, corrected, lake, replay)
    routed.unpersist()
    return replay_report(stored_outcomes(spark, lake, past, replay), past, replay)
