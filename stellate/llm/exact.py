"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed size. The distinct blocks are sorted and
numbered, and every block gets its number as its name. Then neighbouring names
are paired and the distinct pairs are numbered in the same way, until one name
is left for each text. A name stands for one content only, so texts of as many
blocks are equal exactly if their last names are; no digest is trusted.

Only texts that can have an equal are cut up: the first naming covers one block
of every text made of its length, its beginning and its end, and a text alone
under its name is told apart already.

Only DataFrame functions are used. Results for odd input: NULL counts as the
empty text; rows that repeat a doc_id and its text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.sequence import sequence_key
from stellate.sources.tables import stored

BLOCK_CHARS = 4096
EDGE_CHARS = 48


def squeezed(text: Column) -> Column:
    """The text with every run of blanks and line breaks as one space; NULL as ''."""
    # Matches only the runs that are not one space already.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def named(rows: DataFrame, content: list[str], name: str) -> DataFrame:
    """Replace the columns ``content`` by ``name``, an integer that is the same
    for equal contents only: the place of the content among the sorted distinct ones."""
    distinct = rows.select(*content).distinct()
    # A block sorts by its beginning, then by a hash: the sort keys that Spark samples
    # stay short, and as the rows are distinct, each has a number of its own in any case.
    texts = {f.name for f in rows.schema if f.dataType.simpleString() == "string"}
    keys = [[F.substring(c, 1, EDGE_CHARS), F.xxhash64(c)] if c in texts else [F.col(c)] for c in content]
    names = stored(sequence_key(distinct, [k for part in keys for k in part], name), "block_names")
    return rows.join(names, content).drop(*content)


def text_names(texts: DataFrame) -> DataFrame:
    """doc_id and ``name`` (levels, number) of every row of (doc_id, text):
    equal for equal texts and for no others."""
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    cut = texts.select("doc_id", F.posexplode_outer(blocks).alias("at", "block"))
    rows = stored(named(cut.fillna({"at": 0, "block": ""}), ["block"], "number"), "named_blocks")
    finished, level = [], 0
    while True:
        # A text of one name is done; those of more go on with their pairs.
        lengths = rows.groupBy("doc_id").agg(F.max("at").alias("last"))
        done = lengths.filter("last = 0").select("doc_id")
        finished.append(
            rows.join(done, "doc_id", "left_semi").select("doc_id", F.struct(F.lit(level).alias("levels"), "number").alias("name"))
        )
        rows = rows.join(done, "doc_id", "left_anti")
        if rows.isEmpty():
            break
        side = F.col("at") % 2
        pairs = rows.groupBy("doc_id", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            F.max(F.when(side == 0, F.col("number"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("number"))), F.lit(0)).alias("right"),
        )
        rows, level = stored(named(pairs, ["left", "right"], "number"), "named_pairs"), level + 1
    names = finished[0]
    for more in finished[1:]:
        names = names.union(more)
    return names


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id (smallest doc_id of the equal texts), group_size, kept and
    text_sha256 of every document; texts are compared after ``squeezed``."""
    text = docs.select("doc_id", squeezed(F.col("text")).alias("text"))
    edges = text.select(
        "doc_id", F.length("text").alias("length"), F.substring("text", 1, EDGE_CHARS).alias("begin"),
        F.expr(f"right(text, {EDGE_CHARS})").alias("end"), F.sha2("text", 256).alias("text_sha256"),
    )
    outlines = stored(edges, "text_outlines")
    outline = ["length", "begin", "end"]
    shared = stored(outlines.groupBy(*outline).count().filter("count > 1").drop("count"), "shared_outlines")
    alike = stored(outlines.join(shared, outline, "left_semi").select("doc_id").distinct(), "possible_copies")
    names = stored(text_names(text.join(alike, "doc_id", "left_semi")).distinct(), "text_names")

    groups = names.groupBy("name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = stored(groups.filter("group_size > 1"), "copy_groups")
    members = stored(names.join(copies, "name").select("doc_id", "keep_id", "group_size").distinct(), "copy_members")
    all_docs = outlines.select("doc_id", "text_sha256").join(members, "doc_id", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return all_docs.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"), "text_sha256",
    )
