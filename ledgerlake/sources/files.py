"""Landing objects read straight from storage.

``read_landing_folder`` lists every object under a folder with Spark's
``binaryFile`` source and shapes it like the landing table (object key
relative to the folder, size, upload time as UTC wall-clock time, bytes), so
the file gate and the CSV parser run unchanged over real files. Each file's
own header names its columns, so files with different column orders read
correctly (unlike a positional multi-file CSV scan).

Spark's file listing skips names starting with ``_`` or ``.`` and its
``binaryFile`` scan omits zero-byte files; such objects only reach the gate
through the landing table or upload notifications.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    root = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # Paths come back fully qualified (scheme added); keep the part after the folder.
    relative = F.regexp_replace(F.col("path"), "^.*?" + re.escape(root) + "/", "")
    zone = spark.conf.get("spark.sql.session.timeZone")
    uploaded = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz"))
    return files.select(
        relative.alias("path"),
        F.col("length").alias("size"),
        uploaded.alias("modified_at"),
        F.col("content"),
    )
