"""Files without a notification are found and loaded once."""

import os

from ledgerlake.plans import landing
from ledgerlake.plans.validation import layout


def test_states_of_files_and_reports(spark):
    routed = spark.createDataFrame(
        [("landing/a", True, True, "bronze/a"), ("landing/b", True, True, "bronze/b"), ("landing/c", False, True, "rejected/c"),
         ("landing/old/b", True, False, "bronze/b"), ("landing/A", True, True, "bronze/A")],
        "path string, valid boolean, kept boolean, destination string")
    decoded = spark.createDataFrame([("landing/a",), ("landing/a",), ("landing/gone",), ("landing/c",)], "key string")
    assert {r.key: tuple(r)[1:] for r in landing.reconcile_uploads(routed, decoded).collect()} == {
        "landing/a": ("matched", 2, "bronze/a"), "landing/b": ("unreported", 0, "bronze/b"), "landing/c": ("matched", 1, None),
        "landing/old/b": ("unreported", 0, None), "landing/A": ("unreported", 0, "bronze/A"), "landing/gone": ("absent", 1, None)}


def test_unreported_files_are_loaded_once(spark, sf001, tmp_path, fresh_lake):
    base = str(tmp_path)
    for name in os.listdir(sf001):
        if name.startswith(("bronze_", "landing_files")):
            os.symlink(f"{sf001}/{name}", tmp_path / name)
    # For this test, half of the notifications are withheld.
    events = spark.read.parquet(f"{sf001}/arrival_events.parquet")
    events.where("event_seq % 2 = 0").write.parquet(f"{tmp_path}/arrival_events.parquet")
    files = {r.path: r.record_count for r in landing.file_gate(spark, base).collect()}
    loaded = []
    for _ in range(2):
        found = landing.unreported_uploads(spark, base).collect()
        assert files.keys() == {r.key for r in found if r.state != "absent"}
        late = {r.destination: files[r.key] for r in found if r.state == "unreported" and r.destination}
        rows: dict[str, int] = {}
        for entity in {d.split("/")[1] for d in late}:
            table = landing.read_loaded(spark, layout(spark, base).table("bronze_loaded", "unreported", entity), entity)
            rows |= {r["source_file"]: r["count"] for r in table.groupBy("source_file").count().collect()}
        assert rows == late
        loaded.append(rows)
    assert loaded[0] and loaded[0] == loaded[1]
