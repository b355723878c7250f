"""Published sets, compaction and replays: readers see whole commits only, and repeats add nothing."""

import datetime as dt

import pytest
from bronze_rows import bronze_frame

from ledgerlake.contracts import ENTITIES
from ledgerlake.plans import publishing
from ledgerlake.plans.compaction import compact_months, month_files, read_months
from ledgerlake.plans.validation import LakeLayout, Run
from ledgerlake.sources.commits import commit, commits, current_folders

CUSTOMER = {"customer_name": "Ann", "email": "a@x.org"}


def _bronze(spark, customers: list[dict]):
    return {c.entity: bronze_frame(spark, c.entity, customers if c.entity == "customer" else []) for c in ENTITIES}


def test_a_stopped_run_shows_nothing_and_a_restart_adds_nothing_twice(spark, tmp_path):
    lake = LakeLayout(str(tmp_path))
    publishing.publish_run(spark, _bronze(spark, [{"customer_id": "C1", **CUSTOMER}]), lake, Run.start())
    grown, second = _bronze(spark, [{"customer_id": f"C{i}", **CUSTOMER} for i in range(3)] + [{"customer_id": "C9"}]), Run.start()

    def seen() -> tuple[int, int]:
        return publishing.published_silver(spark, lake)["customer"].count(), publishing.published_audit(spark, lake).count()

    publishing.write_run(grown, lake, second, ENTITIES[:4])
    assert seen() == (1, 5)
    for _ in range(2):
        publishing.publish_run(spark, grown, lake, second)
        assert seen() == (3, 10)
    assert spark.read.parquet(lake.quarantine("customer")).count() == 1


def test_commits_switch_all_parts_at_once(spark, tmp_path):
    log = str(tmp_path / "log")
    assert current_folders(spark, log) == {}
    commit(spark, log, "r1", {"a": "1", "b": "1"})
    commit(spark, log, "r2", {"b": "2", "c": "2"})
    commit(spark, log, "r2", {"b": "3"})
    assert current_folders(spark, log) == {"a": "1", "b": "2", "c": "2"}
    assert commits(spark, log).count() == 4


@pytest.mark.parametrize("target_bytes", [1 << 20, 2500])
def test_compaction_keeps_every_row(spark, tmp_path, target_bytes):
    log, folder = str(tmp_path / "log"), str(tmp_path / "data")
    days = [dt.date(2025, 1 + i % 2, 1 + i % 28) for i in range(200)]
    rows = spark.createDataFrame([(i % 50, d, float("nan") if i % 7 == 0 else i / 3) for i, d in enumerate(days)], "id long, day date, x double")
    for month in (1, 2):
        rows.where(f"month(day) = {month}").repartition(9).write.parquet(f"{folder}/old/month=2025-0{month}")
    commit(spark, log, "old", {f"2025-0{m}": f"{folder}/old/month=2025-0{m}" for m in (1, 2)})

    def files() -> dict[str, tuple[int, int]]:
        found = month_files(read_months(spark, log, rows.schema), "day").collect()
        return {r["month"]: (r["files"], -(-r["bytes"] // target_bytes)) for r in found}

    before = files()
    assert {m: n for m, (n, _) in before.items()} == {"2025-01": 9, "2025-02": 9}
    compact_months(spark, log, folder, rows.schema, "day", target_bytes)
    assert all(n <= before[month][1] < 9 for month, (n, _) in files().items())
    stored = read_months(spark, log, rows.schema)
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()
    if target_bytes > 2500:
        compact_months(spark, log, folder, rows.schema, "day", target_bytes)
        assert commits(spark, log).count() == 4


def test_replay_reports_what_became_of_quarantined_keys(spark, tmp_path):
    lake, outcomes = LakeLayout(str(tmp_path)), str(tmp_path / "outcomes")
    a, b = "bronze/customer/a.csv", "bronze/customer/b.csv"
    rows = [
        {"customer_id": "C1", "source_file": a},  # name and email missing, later filled in
        {"customer_id": "C2", **CUSTOMER, "source_file": a}, {"customer_id": "C2", **CUSTOMER, "source_file": b},
        {"customer_id": "C3", **CUSTOMER, "source_file": a}, {"source_file": b}, {"customer_id": "C4", "source_file": b},
    ]
    past, replay = Run.start(), Run.start()
    bronze = _bronze(spark, rows)
    publishing.publish_run(spark, bronze, lake, past, outcomes)
    # The corrected file names C1, sends C2 no more, and spoils C3.
    sent = [{"customer_id": "C1", **CUSTOMER}, {"customer_id": "C3"}]
    header = list(sent[0])
    records = [",".join(header), *[",".join(r.get(n, "") for n in header) for r in sent]]
    routed = spark.createDataFrame(
        [(a, "customer", True, True, a, dt.datetime(2026, 1, 1), header, records)],
        "path string, entity string, valid boolean, kept boolean, destination string, modified_at timestamp_ntz, "
        "header array<string>, _records array<string>")
    corrected = bronze | {"customer": publishing.corrected_bronze(bronze["customer"], routed, "customer")}
    for _ in range(2):
        publishing.publish_run(spark, corrected, lake, replay, outcomes)
        found = publishing.replay_report(spark.read.parquet(outcomes), past, replay).collect()
        assert {r.key_value: (r.past_reasons, r.past_rows, r.open_rows, r.recovered) for r in found} == {
            "C1": (["null"], 1, 0, True), "C2": (["duplicate"], 2, 0, True), None: (["null"], 1, 1, False), "C4": (["null"], 1, 1, False)}
        silver = publishing.published_silver(spark, lake)["customer"]
        assert sorted(r.customer_id for r in silver.collect()) == ["C1", "C2"]


def test_stored_tables_tell_what_became_of_quarantined_keys(spark, tmp_path):
    lake, past, replay = LakeLayout(str(tmp_path)), Run.start(), Run.start()
    named = [{"customer_id": f"C{i}", **CUSTOMER} for i in range(4)]
    publishing.publish_run(spark, _bronze(spark, [*named, named[0], {"customer_id": "C8"}, {"customer_id": "C1"}, {}]), lake, past)
    publishing.publish_run(spark, _bronze(spark, [*named[:3], named[2], {"customer_id": "C8"}, {}]), lake, replay)
    found = publishing.replay_report(publishing.stored_outcomes(spark, lake, past, replay), past, replay).collect()
    assert {r.key_value: (r.past_reasons, r.past_rows, r.open_rows, r.recovered) for r in found} == {
        "C0": (["duplicate"], 2, 0, True), "C1": (["null"], 1, 0, False), "C8": (["null"], 1, 1, False), None: (["null"], 1, 1, False)}
