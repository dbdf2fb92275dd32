"""Latin-1 CSV: files on disk read under a declared schema, and whole files
stored in table rows parsed into records, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import types as T

from stellate import schema
from stellate.sources import exports
from stellate.sources.csv_files import csv_to_parquet, read_csv

SMALL_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("n_kills", T.IntegerType()),
        T.StructField("motive", T.StringType()),
    ]
)

# Made-up rows for the test: accents, a quoted comma, doubled quote and newline,
# an empty integer, and the NA / N/A tokens.
SMALL_TEXT = (
    "year,city,summary,n_kills,motive\r\n"
    '1999,Bogotá,"He said ""stop"", then\nleft",3,NA\r\n'
    "2001,São Paulo,plain,,N/A\r\n"
    "2003,Oslo,,7,unknown\r\n"
)


def test_types_are_inferred_without_a_schema(spark, out_dir):
    path = os.path.join(out_dir, "numbers.csv")
    with open(path, "wb") as f:  # made-up values, some of them no numbers of their column's kind
        f.write("year,lat.deg,code,none,big\n1999,4.5,12,NA,1\nNA,-7,1d,,99999999999999999999\n2001,1e2,3,N/A,2\n".encode("latin-1"))
    df = read_csv(spark, path)
    assert [t for _, t in df.dtypes] == ["bigint", "double", "string", "string", "double"]
    assert df.columns == ["year", "lat.deg", "code", "none", "big"]
    assert sorted(tuple(r)[:4] for r in df.filter("year IS NOT NULL").collect()) == [(1999, 4.5, "12", None), (2001, 100.0, "3", None)]
    assert read_csv(spark, path).filter("year IS NULL").first()["lat.deg"] == -7.0


def test_latin1_csv_round_trip(spark, out_dir):
    path = os.path.join(out_dir, "reports.csv")
    with open(path, "wb") as f:
        f.write(SMALL_TEXT.encode("latin-1"))
    df = read_csv(spark, path, SMALL_SCHEMA)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        (1999, "Bogotá", 'He said "stop", then\nleft', 3, None),
        (2001, "São Paulo", "plain", None, None),
        (2003, "Oslo", None, 7, "unknown"),
    ]
    copy = csv_to_parquet(spark, path, os.path.join(out_dir, "reports.parquet"), SMALL_SCHEMA)
    assert copy.schema == df.schema
    assert sorted(tuple(r) for r in copy.collect()) == rows


def _record(values: dict) -> list[str]:
    return ["" if values.get(n) is None else str(values[n]) for n in schema.RAW_NAMES]


def _file(records: list[list[str]], newline: str) -> bytes:
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=newline)
    writer.writerow(schema.RAW_NAMES)
    for rec in records:
        writer.writerow(rec)
    return buf.getvalue().encode("latin-1")


def test_exports_parse_like_python_csv(spark):
    # Made-up export files: multi-line quoted text, CRLF and LF endings, a
    # truncated record and an unparseable number.
    good = _record({"year": 2001, "month": 2, "day": 3, "country_id": 95, "country": "Núñez", "city": "A,B",
                    "summary": 'line one\n"quoted", line two', "n_kills": 4, "latitude": 1.5, "motive": "NA"})
    empty_first = _record({"month": 1, "summary": "", "group_name": "N/A", "prop_value": -99})
    truncated = _record({"year": 2005, "city": "Cut"})[:20]
    bad = _record({"year": "20x1", "city": "Bad"})
    files = [(1, _file([good, empty_first], "\r\n")), (2, _file([truncated, good, bad], "\n"))]
    df = spark.createDataFrame(files, "export_id long, content binary")
    typed = {(r.export_id, r.record_no): r for r in exports.typed_records(df).collect()}
    for export_id, content in files:
        parsed = list(csv.reader(io.StringIO(content.decode("latin-1"), newline="")))[1:]
        for no, rec in enumerate(parsed, start=1):
            got = typed[(export_id, no)]
            assert got.n_fields == len(rec)
            if len(rec) != len(schema.RAW_NAMES):
                assert got.reason == "field_count"
                continue
            expected = {}
            for (name, t), v in zip(schema.RAW_COLUMNS, rec):
                v = None if v in exports.NULL_TOKENS else v
                if v is not None and t != "string":
                    try:
                        v = int(v) if t == "int" else float(v)
                    except ValueError:
                        expected["_bad"] = True
                        v = None
                expected[name] = v
            if expected.pop("_bad", False):
                assert got.reason == "bad_number"
                continue
            assert got.reason is None
            assert {n: got[n] for n in schema.RAW_NAMES} == expected
    assert len(typed) == 5


def _one_field_files(spark, texts: list[str]):
    """One export per text, whose single record has the text as its summary field."""
    at = schema.RAW_NAMES.index("summary")
    header = ",".join(schema.RAW_NAMES)
    files = []
    for i, text in enumerate(texts):
        fields = [""] * len(schema.RAW_NAMES)
        fields[at] = text
        record = ",".join(fields)
        files.append((i, f"{i}.csv", f"{header}\n{record}\n{record}".encode("latin-1")))
    return spark.createDataFrame(files, "export_id long, file_name string, content binary")


def test_unusual_fields_lose_no_record(spark):
    # Made-up fields: very many doubled quotes, a bare quote, a lone CR, text after a quote.
    texts = ['"' + '""' * 100_000 + '"', 'six" tall', "one\rtwo", '"a ""b"""', '"a"b']
    expected = ['"' * 100_000, 'six" tall', "one\rtwo", 'a "b"', "ab"]
    typed = exports.typed_records(_one_field_files(spark, texts))
    got = sorted((r.export_id, r.record_no, r.reason, r.summary) for r in typed.collect())
    assert got == [(i, n, None, e) for i, e in enumerate(expected) for n in (1, 2)]


def test_numbers_with_type_suffix_are_rejected(spark):
    fields = {"latitude": "1d", "year": "2001"}
    content = _file([_record(fields), _record({"latitude": "-1.5e1"})], "\n")
    typed = exports.typed_records(spark.createDataFrame([(1, "a.csv", content)], "export_id long, file_name string, content binary"))
    assert sorted((r.record_no, r.reason, r.latitude) for r in typed.collect()) == [(1, "bad_number", 1.0), (2, None, -15.0)]
