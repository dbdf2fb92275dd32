"""Latin-1 CSV files on disk: reading under a declared schema, and Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.sources.exports import DECIMAL_NUMBER, ENCODING, NULL_TOKENS, is_whole_number


def _inferred_types(texts: DataFrame) -> list[str]:
    """bigint, double or string for every column, whichever holds all its values;
    one pass over the rows. Missing values decide nothing."""
    checks = []
    for i, name in enumerate(texts.columns):
        value = texts[f"`{name}`"]
        checks.append(F.bool_and(F.when(value.isNotNull(), is_whole_number(value))).alias(f"whole_{i}"))
        checks.append(F.bool_and(value.rlike(DECIMAL_NUMBER)).alias(f"decimal_{i}"))
    found = texts.agg(*checks).first() if checks else []
    return ["bigint" if whole else "double" if decimal else "string" for whole, decimal in zip(found[::2], found[1::2])]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_values: list[str] | None = None,
    encoding: str = ENCODING,
) -> DataFrame:
    """Read CSV files with a header, quoted fields (doubled quotes, newlines
    inside) and the given encoding.

    Every column is first read as text, so that each of ``null_values`` can
    stand for a missing value (Spark's reader accepts only one such token);
    then columns are cast to ``schema``. Without one, a column becomes bigint or
    double if all its values are such numbers, which takes one more pass.
    """
    null_values = NULL_TOKENS if null_values is None else null_values
    reader = spark.read.option("header", True).option("encoding", encoding).option("multiLine", True)
    reader = reader.option("escape", '"').option("quote", '"').option("nullValue", None)
    if schema is None:
        raw = reader.option("inferSchema", False).csv(path)
        named = [(c, raw[f"`{c}`"]) for c in raw.columns]
        texts = raw.select(*[F.when(~value.isin(*null_values), value).alias(c) for c, value in named])
        return texts.select(*[texts[f"`{c}`"].cast(t).alias(c) for c, t in zip(texts.columns, _inferred_types(texts))])
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = reader.schema(text_schema).csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name).isin(*null_values), None).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: T.StructType | None = None) -> DataFrame:
    """Convert CSV files to one Parquet table at ``dst`` (a new path) and return it."""
    read_csv(spark, src, schema).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their types. Names match
    whatever their letter case; columns the input lacks are NULL."""
    present = {name.lower(): df[f"`{name}`"] for name in df.columns}
    return df.select(
        *[
            present.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
