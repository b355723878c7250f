"""Reading landing objects from storage and the lake's sinks."""

from pyspark.sql import functions as F

from ledgerlake.contracts import contract
from ledgerlake.operators import gate
from ledgerlake.sources.files import read_landing_folder
from ledgerlake.sources.sinks import read_back, write_run_partitions

HEADER = ",".join(contract("customer").names)


def test_landing_folder_reads_files_by_their_own_header(spark, tmp_path):
    # Files below are made up for the test.
    root = tmp_path / "bucket"
    (root / "landing" / "customer").mkdir(parents=True)
    (root / "landing" / "customer" / "a.csv").write_text(f"{HEADER}\nC1,Ann,a@b,1,P,M,I,2025-01-01,2025-01-02 09:00:00\n")
    reordered = "email,customer_id,customer_name,phone,city,state,country,created_date,updated_at"
    (root / "landing" / "customer" / "b.csv").write_text(f"{reordered}\nb@c,C2,Bo,2,P,M,I,2025-01-01,2025-01-02 09:00:00\n")
    landing = read_landing_folder(spark, str(root))
    assert sorted(r.path for r in landing.collect()) == ["landing/customer/a.csv", "landing/customer/b.csv"]
    recs = gate.records_of_accepted(gate.verdicts(landing))
    got = {r.fields["customer_id"]: r.fields["email"] for r in recs.collect()}
    assert got == {"C1": "a@b", "C2": "b@c"}


def test_run_partitions_replace_only_their_own(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("r1", 1), ("r1", 2)], "run_id string, v int")
    write_run_partitions(df, path, ("run_id",))
    write_run_partitions(df, path, ("run_id",))
    write_run_partitions(spark.createDataFrame([("r2", 3)], "run_id string, v int"), path, ("run_id",))
    counts = {r.run_id: r["count"] for r in read_back(spark, path).groupBy("run_id").count().collect()}
    assert counts == {"r1": 2, "r2": 1}
    assert read_back(spark, path).where(F.col("run_id") == "r2").first().v == 3
