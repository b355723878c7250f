"""Landing to Bronze: gate uploaded files, route them, parse and load accepted ones.

The gate's verdicts and routes are written as manifest tables, partitioned by
run, so every run leaves an inspectable record of what it accepted and why it
rejected the rest. Landing files are never moved or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.contracts import ENTITIES, LINEAGE_COLUMNS, contract
from ledgerlake.operators import events as ev
from ledgerlake.operators import gate
from ledgerlake.operators.classify import classify, silver_rows, sized_broadcast
from ledgerlake.plans.validation import LakeLayout, Run, layout
from ledgerlake.sources.sinks import read_back, read_or_empty, write_run_partitions
from ledgerlake.sources.tables import bronze_schema, read_bronze, read_events, read_landing, spread_small


#: The load that stored a row; a later load has a greater name.
LOAD = "load_id"


def gate_landing(landing: DataFrame) -> DataFrame:
    """Verdicts for a landing listing; a listing that scans into few partitions is
    spread first so that files are parsed in parallel."""
    return gate.verdicts(spread_small(landing))


def _verdict_view(v: DataFrame) -> DataFrame:
    return v.select(*gate.VERDICT_COLUMNS)


def file_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screen every landing file; write the verdicts as this run's manifest."""
    lake = layout(spark, base_dir)
    run = Run.start()
    v = _verdict_view(gate_landing(read_landing(spark, base_dir))).withColumn("run_id", F.lit(run.run_id))
    path = lake.table("manifest", "verdicts")
    write_run_partitions(v, path, ("run_id",))
    return read_back(spark, path).where(F.col("run_id") == run.run_id).select(*gate.VERDICT_COLUMNS)


def file_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination of every landing file; write the route manifest for this run."""
    lake = layout(spark, base_dir)
    run = Run.start()
    r = gate.routes(gate_landing(read_landing(spark, base_dir))).select(
        "path", "destination", "valid", "kept", "entity", "modified_at", F.lit(run.run_id).alias("run_id")
    )
    path = lake.table("manifest", "routes")
    write_run_partitions(r, path, ("run_id",))
    return read_back(spark, path).where(F.col("run_id") == run.run_id).select("path", "destination", "valid", "kept")


def event_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.decode_notifications(read_events(spark, base_dir)).select(
        "event_seq", "record_no", "bucket", "key", "event_time"
    )


def gate_reported(decoded: DataFrame, verdict: DataFrame) -> DataFrame:
    """Verdicts of the landing files that notifications name (exact key match)."""
    v = verdict.select(F.col("path").alias("key"), "entity", "valid", "errors")
    return decoded.join(v, "key", "inner").select("event_seq", "record_no", "key", "entity", "valid", "errors")


def event_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = ev.decode_notifications(read_events(spark, base_dir))
    return gate_reported(decoded, gate_landing(read_landing(spark, base_dir)))


def event_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.delivery_lag(ev.decode_notifications(read_events(spark, base_dir)))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_events(spark, base_dir)
    return ev.repeated_reports(ev.decode_notifications(events), events)


def landing_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate.records_of_accepted(gate_landing(read_landing(spark, base_dir))).select(
        "path", "entity", "record_no", "fields", "field_count"
    )


def schema_check_files(spark: SparkSession, base_dir: str) -> DataFrame:
    v = gate_landing(read_landing(spark, base_dir)).where(F.col("valid"))
    expected = gate.expected_columns(F.col("entity"))
    missing = F.array_sort(F.array_except(expected, F.col("header")))
    extra = F.array_sort(F.array_except(F.col("header"), expected))
    return v.select(
        "path", "entity", missing.alias("missing"), extra.alias("extra"),
        ((F.size(missing) == 0) & (F.size(extra) == 0)).alias("passes"),
    )


def header_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    v = gate_landing(read_landing(spark, base_dir)).where(F.col("valid"))
    return v.groupBy("entity", F.array_join("header", ",").alias("header")).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


def schema_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose width differs from their header; written to the schema quarantine."""
    lake = layout(spark, base_dir)
    run = Run.start()
    recs = gate.records_of_accepted(gate_landing(read_landing(spark, base_dir)))
    bad = recs.where(F.col("field_count") != F.col("header_count")).select(
        "path", "record_no", "field_count", "header_count", "raw_record", F.lit(run.run_id).alias("run_id")
    )
    path = lake.table("quarantine_schema")
    write_run_partitions(bad, path, ("run_id",))
    stored = read_or_empty(spark, path, bad.schema).where(F.col("run_id") == run.run_id)
    # The run's schema-quarantine count per entity goes to its own audit table.
    counts = stored.join(recs.select("path", "entity").distinct(), "path").groupBy("entity").agg(
        F.count(F.lit(1)).alias("schema_count")).withColumn("run_id", F.lit(run.run_id))
    write_run_partitions(counts, lake.table("audit", "schema_quarantine"), ("run_id",))
    return stored.select("path", "record_no", "field_count", "header_count", "raw_record")


def rejected_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    v = gate_landing(read_landing(spark, base_dir)).where(~F.col("valid"))
    return (
        v.select("entity", "size", F.explode("errors").alias("error"))
        .groupBy("entity", "error")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    )


def landing_daily_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected files per upload day and entity, including empty days."""
    r = gate.routes(gate_landing(read_landing(spark, base_dir))).withColumn("day", F.to_date("modified_at"))
    counts = r.groupBy("day", "entity").agg(
        F.count_if(F.col("valid") & F.col("kept")).alias("accepted_files"),
        F.count_if(~F.col("valid")).alias("rejected_files"),
    )
    names = F.array(*[F.lit(c.entity) for c in ENTITIES])
    grid = (
        r.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
        .select("day", F.explode(names).alias("entity"))
    )
    out = grid.join(counts, ["day", "entity"], "left")
    accepted = F.coalesce("accepted_files", F.lit(0)).cast("long")
    return out.select(
        F.col("day").alias("upload_date"), "entity", accepted.alias("accepted_files"),
        F.coalesce("rejected_files", F.lit(0)).cast("long").alias("rejected_files"),
        (accepted > 0).alias("complete"),
    )


def accepted_bronze_rows(routed: DataFrame, entity: str) -> DataFrame:
    """Bronze-shaped rows (all strings) from the valid, kept files of one entity."""
    c = contract(entity)
    kept = routed.where(F.col("valid") & F.col("kept") & (F.col("entity") == entity))
    # The destination rides along with each file's records: no join back by path,
    # so the records of one very large file never meet in a single reducer.
    recs = gate.records_of_accepted(kept, carry=("destination",))
    return recs.select(
        *[F.col("fields").getItem(n).alias(n) for n in c.names],
        F.col("destination").alias("source_file"),
        F.col("modified_at").alias("file_time"),
    )


def load_routed(spark: SparkSession, base_dir: str, routed: DataFrame, lake: LakeLayout,
                entities=ENTITIES, scope: str = "landing") -> dict[str, DataFrame]:
    """Append rows of accepted, kept landing files to each entity's loaded-Bronze table.

    A file routed again replaces its own earlier rows, and rejected files write nothing. Returns the full Bronze of each entity:
    the existing Bronze table plus every loaded file. ``scope`` separates
    pipelines that load different sets of files into the same lake.
    """
    out: dict[str, DataFrame] = {}
    run = Run.start()
    for c in entities:
        path = lake.table("bronze_loaded", scope, c.entity)
        write_loaded(accepted_bronze_rows(routed, c.entity), path, run.run_id)
        out[c.entity] = read_bronze(spark, base_dir, c.entity).unionByName(read_loaded(spark, path, c.entity))
    return out


def write_loaded(rows: DataFrame, path: str, load_id: str) -> None:
    """Store the Bronze rows of one load; a load that runs again replaces its own rows.

    All files of a load share its partition, so many small files do not become as many folders.
    """
    write_run_partitions(rows.withColumn(LOAD, F.lit(load_id)), path, (LOAD,))


def read_loaded(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Loaded Bronze rows of an entity, each file's from its last load; empty before any file was loaded."""
    c = contract(entity)
    schema = T.StructType([*bronze_schema(c).fields, T.StructField(LOAD, T.StringType())])
    rows = read_or_empty(spark, path, schema)
    held = rows.select("source_file", LOAD).distinct().checkpoint()
    newest = held.groupBy("source_file").agg(F.max(LOAD).alias(LOAD)).checkpoint()
    replaced = held.join(newest, ["source_file", LOAD], "left_anti").checkpoint()
    size = replaced.agg(F.sum(F.length("source_file") + F.length(LOAD) + 48)).first()[0]
    if size:
        # Loads of which nothing is left are not read.
        live = [r[0] for r in newest.select(LOAD).distinct().collect()]
        rows = rows.where(F.col(LOAD).isin(live)).join(sized_broadcast(replaced, spark, size), ["source_file", LOAD], "left_anti")
    return rows.select(*c.names, *LINEAGE_COLUMNS)


def load_landing(spark: SparkSession, base_dir: str, lake: LakeLayout, entities=ENTITIES) -> dict[str, DataFrame]:
    """Gate and route every landing file, then load the accepted ones (see ``load_routed``)."""
    routed = gate.routes(gate_landing(read_landing(spark, base_dir))).persist()
    try:
        return load_routed(spark, base_dir, routed, lake, entities)
    finally:
        routed.unpersist()


def landing_to_bronze_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = layout(spark, base_dir)
    return load_landing(spark, base_dir, lake, (contract("transaction"),))["transaction"]


def reconcile_uploads(routed: DataFrame, decoded: DataFrame) -> DataFrame:
    """Every file and every reported key, and whether both exist.

    ``state`` is ``matched``, ``unreported`` (no notification came) or ``absent`` (no such file).
    ``reports`` counts notifications, and ``destination`` is where an accepted, kept file belongs.
    """
    reports = decoded.groupBy("key").agg(F.count(F.lit(1)).alias("reports"))
    files = routed.select(
        F.col("path").alias("key"), F.lit(True).alias("stored"),
        F.when(F.col("valid") & F.col("kept"), F.col("destination")).alias("destination"))
    state = F.when(F.col("stored").isNull(), "absent").when(F.col("reports").isNull(), "unreported").otherwise("matched")
    return files.join(reports, "key", "full_outer").select(
        "key", state.alias("state"), F.coalesce("reports", F.lit(0)).cast("long").alias("reports"), "destination")


def unreported_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile notifications with the landing area, and load accepted files whose notification never came.

    Loaded files are partitions of their own, so a repeated run replaces them and adds nothing.
    """
    lake = layout(spark, base_dir)
    routed = gate.routes(gate_landing(read_landing(spark, base_dir))).persist()
    found = reconcile_uploads(routed, ev.decode_notifications(read_events(spark, base_dir))).checkpoint()
    missed = found.where("state = 'unreported' AND destination IS NOT NULL").select(F.col("key").alias("path"))
    load_routed(spark, base_dir, routed.join(missed, "path", "left_semi"), lake, scope="unreported")
    routed.unpersist()
    return found


def silver_transaction_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver transactions before and after loading the landing area: added, removed, changed."""
    c = contract("transaction")
    lake = layout(spark, base_dir)
    before = silver_rows(classify(read_bronze(spark, base_dir, "transaction"), c), c)
    after_bronze = load_landing(spark, base_dir, lake, (c,))["transaction"]
    after = silver_rows(classify(after_bronze, c), c)
    others = [n for n in c.names if n != c.key]
    b = before.select(c.key, F.struct(*others).alias("b"))
    a = after.select(c.key, F.struct(*others).alias("a"))
    j = b.join(a, c.key, "full_outer")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"b.{n}").eqNullSafe(F.col(f"a.{n}")), F.lit(n)) for n in sorted(others)])
    )
    change = (
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    return j.select(
        c.key, change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where(F.col("change").isNotNull())
