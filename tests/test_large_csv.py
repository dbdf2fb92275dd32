"""One CSV file cut into blocks at any byte, against the parser of whole files."""

from __future__ import annotations

import os
import random

import pytest

from stellate import jobs, schema
from stellate.sources import exports
from stellate.sources.tables import read_published
from stellate.sources.large_csv import large_file_records

# Made-up fields: line breaks, doubled, bare and trailing quotes, commas, Latin-1 letters.
FIELDS = ["a", "", '"a,b"', '"one\ntwo"', '"\n\n"', '"say ""hi""\n"', 'six" tall', '"a"b', "é\r,x", '"\r\n,"', '""', '"""\n"""', "12"]


def _file(rng: random.Random, records: int) -> bytes:
    text = "x,y,z\r\n"
    for _ in range(records):
        record = ",".join(rng.choice(FIELDS) for _ in range(rng.randrange(1, 5)))
        text += record + rng.choice(["\n", "\r\n", "\n\n"])
    return text.encode("latin-1")


@pytest.mark.parametrize("block_bytes", [7, 64, 1000, 100_000])
def test_records_do_not_depend_on_the_cuts(spark, out_dir, block_bytes):
    content = _file(random.Random(5), 400)
    with open(os.path.join(out_dir, "big.csv"), "wb") as f:
        f.write(content)
    whole = spark.createDataFrame([(1, content)], "export_id long, content binary")
    expected = sorted((r.record_no, r.fields) for r in exports.split_records(whole).collect())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        records = large_file_records(spark, os.path.join(out_dir, "big.csv"))
        assert sorted((r.record_no, r.fields) for r in records.collect()) == expected
        assert all(r.header == ["x", "y", "z"] for r in records.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_loaded_and_rejected_records_are_published(spark, out_dir):
    names = schema.RAW_NAMES
    good, bad = ["2001"] + [""] * (len(names) - 1), ["20x1"] + ["NA"] * (len(names) - 1)
    text = "\n".join(",".join(fields) for fields in (names, good, bad, good[:3], good))
    path = os.path.join(out_dir, "one.csv")
    with open(path, "w") as f:
        f.write(text)
    loaded = jobs.single_file_export_load(spark, path, f"{out_dir}/loaded")
    assert loaded.columns == ["record_no", *names]
    assert sorted((r.record_no, r.year, r.motive) for r in loaded.collect()) == [(1, 2001, None), (4, 2001, None)]
    rejected = read_published(spark, f"{out_dir}/loaded", "export_rejects")
    assert sorted(map(tuple, rejected.collect())) == [(2, "bad_number", 54), (3, "field_count", 3)]
