"""Connected components of a distributed edge list.

Alternating star contraction: a *large star* links every greater neighbour of
a node to the least node around it, a *small star* links the lesser neighbours
and the node itself to their least one. Components of any shape collapse to
stars around their least node in a number of rounds that grows with the
logarithm of their size, long chains included.

Per-node minima are aggregates with map-side combine, and each is stored before
it is joined back, so that adaptive execution can split the rows of a hub that
many nodes link to. No component is ever gathered in one task.

A round stores its tables in as many parts as their links need, not in one per
shuffle partition. Each part costs several files in every shuffle that reads it,
which would outweigh a small link table by far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task of a round handles well.
_LINKS_PER_TASK = 1 << 20


def _stamp(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label linked nodes with the least node of their component.

    ``edges`` holds one link per row in any direction; repeated links, links of
    a node with itself and links with a NULL end are harmless. Returns ``node``
    and ``component`` for every node linked with another one; unlinked nodes are
    not listed. Each round is checkpointed, so a lost executor costs at most one
    round.
    """
    current = (
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
        .checkpoint()
    )
    stamp = _stamp(current)
    parts = max(edges.sparkSession.sparkContext.defaultParallelism, stamp[0] // _LINKS_PER_TASK)
    while stamp[0]:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).coalesce(parts).checkpoint()
        # Only greater neighbours move, so each link is read in one direction here.
        large = (
            current.select(F.col("v").alias("u"), F.col("u").alias("w"))
            .join(least, "u")
            .select(F.col("w").alias("u"), F.col("m").alias("v"))
            .distinct()
            .coalesce(parts)
            .checkpoint()
        )
        least = large.groupBy("u").agg(F.min("v").alias("m")).coalesce(parts).checkpoint()
        joined = large.join(least, "u")
        small = (
            joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionAll(least.select("u", F.col("m").alias("v")))
            .distinct()
            .coalesce(parts)
            .checkpoint()
        )
        previous, stamp, current = stamp, _stamp(small), small
        if stamp == previous:
            break
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
