"""Build small all-string Bronze frames for tests."""

import datetime as dt

from ledgerlake.contracts import contract
from ledgerlake.sources.tables import bronze_schema


def bronze_frame(spark, entity: str, rows: list[dict]):
    """An all-string Bronze frame of ``entity`` from partial rows (missing columns are NULL)."""
    c = contract(entity)
    full = []
    for i, r in enumerate(rows):
        values = [r.get(n) for n in c.names]
        values.append(r.get("source_file", f"bronze/{entity}/f{i % 2}.csv"))
        values.append(r.get("file_time", dt.datetime(2025, 1, 2 + i % 2)))
        full.append(tuple(values))
    return spark.createDataFrame(full, bronze_schema(c))
