"""Fingerprints of input files, so a derived table is rebuilt only when its
input changed."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Raise this when the cleaning steps change what they keep, or when a table stored
# beside the kept incidents changes: those of an older version are then not used again.
CLEANING_VERSION = 2


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files of a table: path, size and modification time.

    Spark lists the files, one row each, and opens none of them; the driver
    receives their number and a sum of hashes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(file)).first()
    return hashlib.sha256(f"{CLEANING_VERSION}/{count}/{total}".encode()).hexdigest()[:32]
