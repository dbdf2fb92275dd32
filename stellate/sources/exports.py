"""CSV export files stored as table rows: decoding, parsing, typing, rejects.

Each row of the exports table carries one whole CSV file in ISO-8859-1. The
file is decoded and split into records and fields with JVM-side regular
expressions, so parsing stays inside Spark's generated code and a file is
handled by one task (a CSV file with quoted newlines cannot be split). A
record whose field count differs from the header's, or whose numeric field
does not parse, is kept aside with its reason instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.schema import RAW_COLUMNS

ENCODING = "ISO-8859-1"

# One CSV field: a double-quoted field with doubled quotes inside (newlines
# allowed), or an unquoted run up to a comma or line end; a lone CR and a quote
# inside it are text. Possessive runs keep long fields off the matcher's stack.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
FIELD = rf'{QUOTED}(?:"[^,\r\n]*+|\z)|(?:[^,\r\n]|\r(?!\n))*+'
# One record: fields separated by commas, ended by LF, CRLF or the end of text.
RECORD = rf"((?:{FIELD})(?:,(?:{FIELD}))*+)(?:\r?\n|\z)"
# The fields of one record, each preceded by a comma. Records are matched with
# a comma put in front, so no field match is empty: after an empty match a
# regex scan moves one character on and would skip the next delimiter.
FIELD_IN_RECORD = rf",({FIELD})"

# A plain decimal number; casts alone would accept type suffixes such as 1d.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The numbers that a column's type is inferred from; white space is no part of one.
WHOLE_NUMBER = r"^[+-]?\d+\z"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Field text that stands for a missing value.
NULL_TOKENS = ["", "NA", "N/A"]


def _unquoted(field: Column) -> Column:
    """The text of a field; what follows a closing quote belongs to it."""
    inner = F.replace(F.regexp_extract(field, f'^"({QUOTED[1:]})', 1), F.lit('""'), F.lit('"'))
    after = F.regexp_replace(field, f'^{QUOTED}"?', "")
    return F.when(field.startswith('"'), F.concat(inner, after)).otherwise(field)


def _value(field: Column) -> Column:
    text = _unquoted(field)
    return F.when(text.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)


def record_fields(record: Column) -> Column:
    """The fields of a record as they are written."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_IN_RECORD), 1)


def unquoted_fields(record: Column) -> Column:
    return F.transform(record_fields(record), _unquoted)


def split_records(exports: DataFrame, with_header: bool = False) -> DataFrame:
    """One row per CSV record: export_id, file_name, record_no (1-based,
    header excluded), the record's fields as strings and the header's column
    names. ``with_header`` adds the header itself as record 0."""
    text = F.decode(F.col("content"), ENCODING)
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD), 1), lambda r: r != "")
    name = F.col("file_name") if "file_name" in exports.columns else F.lit(None).cast("string")
    files = exports.select("export_id", name.alias("file_name"), records.alias("records"))
    header = unquoted_fields(F.element_at("records", 1))
    exploded = files.select(
        "export_id", "file_name", header.alias("header"), F.posexplode("records").alias("record_no", "record")
    )
    return exploded.filter((F.col("record_no") > 0) | F.lit(with_header)).select(
        "export_id",
        "file_name",
        F.col("record_no").cast("int").alias("record_no"),
        "header",
        record_fields(F.col("record")).alias("fields"),
    )


def typed_records(exports: DataFrame) -> DataFrame:
    """Every record of the export files with its typed columns, its field count and
    the reason it cannot be loaded (NULL when it can)."""
    return with_types(split_records(exports), ["export_id", "file_name", "record_no"])


def with_types(records: DataFrame, ids: list[str]) -> DataFrame:
    """The records (header and fields) with the columns ``ids``, n_fields, reason and typed columns.

    Unquoting and NULL tokens are applied once per field with an array
    transform; a single lambda over (value, declared type) pairs flags
    numbers that do not parse; each column is then one cast.
    """
    split = records.withColumn("values", F.transform("fields", _value))
    types = F.array(*[F.lit(t) for _, t in RAW_COLUMNS])

    def unparsed(v: Column, t: Column) -> Column:
        as_int = v.try_cast("int").isNull()
        as_double = v.try_cast("double").isNull() | ~v.rlike(NUMBER)
        return v.isNotNull() & F.when(t == "int", as_int).when(t == "double", as_double).otherwise(F.lit(False))

    bad_number = F.exists(F.zip_with("values", types, unparsed), lambda b: F.coalesce(b, F.lit(False)))
    n_fields = F.size("fields")
    reason = F.when(n_fields != F.size("header"), F.lit("field_count")).when(bad_number, F.lit("bad_number"))
    columns = []
    for i, (name, t) in enumerate(RAW_COLUMNS):
        value = F.try_element_at("values", F.lit(i + 1))
        columns.append((value if t == "string" else value.try_cast(t)).alias(name))
    return split.select(
        *ids, n_fields.cast("int").alias("n_fields"), reason.alias("reason"),
        *columns,
    )


def is_whole_number(value: Column) -> Column:
    """Whether a text is a whole number of 64 bits."""
    return value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()


def infer_schema(exports: DataFrame) -> DataFrame:
    """The type of every column as its values suggest it: 'bigint' when all are
    whole numbers of 64 bits, else 'double' when all are decimal numbers, else
    'string', as for a column without values. Missing values decide nothing.

    Records with as many fields as their header count. Each field becomes a row
    that is summed up before the shuffle, so one row per column and task travels.
    """
    records = split_records(exports, with_header=True).filter(F.size("fields") == F.size("header"))
    cells = records.select("record_no", F.posexplode(F.arrays_zip("header", F.transform("fields", _value).alias("value"))))
    cells = cells.select("pos", F.col("col")["header"].alias("column_name"), F.col("col")["value"].alias("value"), "record_no")
    value, is_record = F.col("value"), F.col("record_no") > 0
    summed = cells.groupBy("column_name").agg(
        (F.min("pos") + 1).cast("int").alias("position"),
        F.count(F.when(is_record, value)).alias("n_values"),
        F.count(F.when(is_record & value.isNull(), 1)).alias("n_missing"),
        F.count(F.when(is_record & is_whole_number(value), 1)).alias("_whole"),
        F.count(F.when(is_record & value.rlike(DECIMAL_NUMBER), 1)).alias("_decimal"),
    )
    inferred = (
        F.when(F.col("n_values") == 0, "string")
        .when(F.col("_whole") == F.col("n_values"), "bigint")
        .when(F.col("_decimal") == F.col("n_values"), "double")
        .otherwise("string")
    )
    return summed.select("column_name", "position", inferred.alias("inferred_type"), "n_values", "n_missing")


def loaded_records(typed: DataFrame) -> DataFrame:
    """Records that load: export_id, record_no and the 54 typed raw columns."""
    return typed.filter(F.col("reason").isNull()).select("export_id", "record_no", *[n for n, _ in RAW_COLUMNS])


def rejected_records(typed: DataFrame, with_file_name: bool = False) -> DataFrame:
    """Records that do not load, with the reason and their field count (and
    the file's name, for the stored set-aside table)."""
    columns = ["export_id", *(["file_name"] if with_file_name else []), "record_no", "reason", "n_fields"]
    return typed.filter(F.col("reason").isNotNull()).select(*columns)
