"""A Merkle tree over a table: digests that prove which rows a dataset holds.

Every row is a leaf. The leaves of a group (a source, say) are numbered by their
key, and runs of ``FANOUT`` neighbours become one node again and again until one
node, the group's root, is left; the groups' roots lead to the table's root in
the same way. A node is labelled with the interval of leaf ranks it covers.
Nodes lie in buckets by level and position; an ancestor is attached by joining a
node's bucket of that level, where the interval contains the node's, and its
siblings are the parent's other intervals. So every row gets its proof, the
siblings on its way to the root, and anyone who holds a row, its proof and the root
can tell whether the row has changed.

No join meets more than ``FANOUT`` rows under one key, however large a group is.

Results for odd input: a NULL field differs from an empty one; rows that repeat
a key are leaves of their own, ordered by their digest; a NULL group is a group,
the first; a NULL key comes first in its group; an empty table has no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.sequence import sequence_key
from stellate.sources.tables import stored

FANOUT = 16
STEP = "array<struct<before: string, after: string>>"


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or '-' for NULL."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _siblings(run: Column, low: Column) -> Column:
    """The digests of a run on either side of the node whose interval begins at ``low``."""
    return F.struct(
        _digests(F.filter(run, lambda n: n["low"] < low)).alias("before"),
        _digests(F.filter(run, lambda n: n["low"] > low)).alias("after"),
    )


def levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The inner nodes of every level, lowest first, and the root of every group.

    ``nodes`` has tree (the group's number), at (position in the group, from 0), n
    (nodes in the group), low and high (covered leaf ranks) and digest. An inner
    node also has its children, ``run``.
    """
    columns = ["tree", "at", "n", "low", "high", "digest"]
    built, roots = [], nodes.filter("n = 1").select(*columns)
    while not (open_nodes := nodes.filter("n > 1")).isEmpty():
        run = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        parents = open_nodes.groupBy(
            "tree", F.expr(f"at div {FANOUT}").alias("at"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n")
        ).agg(run.alias("run"))
        ends = {"low": F.col("run")[0]["low"], "high": F.element_at("run", -1)["high"], "digest": F.sha2(_digests(F.col("run")), 256)}
        nodes = stored(parents.withColumns(ends), "tree_nodes")
        built.append(nodes)
        roots = roots.union(nodes.filter("n = 1").select(*columns))
    return built, roots


def with_ancestors(nodes: DataFrame, parents: list[DataFrame]) -> DataFrame:
    """Add ``steps``: the siblings met on the way from each node (tree, at, low,
    high) to its group's root. ``parents`` holds the levels above the nodes."""
    nodes = nodes.withColumn("steps", F.array().cast(STEP)).withColumn("child", F.col("low"))
    for level, above in enumerate(parents, 1):
        ancestor = above.select(
            F.col("tree").alias("a_tree"), F.col("at").alias("a_bucket"), F.col("low").alias("a_low"),
            F.col("high").alias("a_high"), F.col("run").alias("a_run"),
        )
        bucket = F.expr(f"at div {FANOUT**level}")
        contained = (F.col("a_low") <= F.col("low")) & (F.col("high") <= F.col("a_high"))
        met = nodes.join(ancestor, (F.col("tree") == F.col("a_tree")) & (bucket == F.col("a_bucket")) & contained, "left")
        # Of the parent's children, all but the one this way came through are siblings.
        step = F.array(_siblings(F.col("a_run"), F.col("child")))
        nodes = met.withColumns({
            "steps": F.when(F.col("a_low").isNull(), F.col("steps")).otherwise(F.concat("steps", step)),
            "child": F.coalesce("a_low", "child"),
        }).drop("a_tree", "a_bucket", "a_low", "a_high", "a_run")
    return nodes.drop("child")


def proofs(docs: DataFrame, fields: list[str], group: str = "source", key: str = "doc_id",
           carry: dict[str, Column] | None = None) -> DataFrame:
    """``key``, leaf, subroot (of the leaf's group), root and proof of every row,
    and the columns ``carry``. A proof lists, from the leaf up, the siblings before
    and after; ``folded`` computes a root from it."""
    carry = carry or {}
    leaves = stored(
        docs.select(F.col(key).alias("key"), F.col(group).alias("part"), record_digest([F.col(f) for f in fields]).alias("digest"),
                    F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in carry.items()]).alias("carried")),
        "leaves",
    )
    order = [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    ranked = sequence_key(leaves, order, "rank")
    groups = ranked.groupBy("part").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    groups = stored(sequence_key(groups, [F.col("first")], "tree"), "leaf_groups")
    placed = ranked.join(groups.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part")))

    # The lowest runs are built with what their leaves carry, so that rows are shuffled once.
    leaf = F.struct(F.col("rank").alias("low"), F.col("rank").alias("high"), "digest", "key", "carried")
    runs = placed.groupBy("tree", F.expr(f"(rank - first) div {FANOUT}").alias("at"), "n").agg(F.array_sort(F.collect_list(leaf)).alias("run"))
    alone = F.col("n") == 1  # a leaf without neighbours is its group's root itself
    runs = stored(
        runs.select(
            "tree", "at", F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"), F.col("run")[0]["low"].alias("low"),
            F.element_at("run", -1)["high"].alias("high"), alone.alias("alone"), "run",
            F.when(alone, F.col("run")[0]["digest"]).otherwise(F.sha2(_digests(F.col("run")), 256)).alias("digest"),
        ),
        "leaf_runs",
    )
    inner, subroots = levels(runs)
    top = stored(subroots.select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(groups.count()).alias("n"), "low", "high", "digest",
        F.col("tree").alias("group_tree"),
    ), "group_roots")
    upper, roots = levels(top)
    root = roots.first()
    above = with_ancestors(top, upper).select(
        F.col("group_tree"), F.col("digest").alias("subroot"), F.col("steps").alias("upper_steps")
    )
    attached = with_ancestors(runs, inner).join(above, F.col("tree") == F.col("group_tree"))
    rows = attached.select("*", F.explode("run").alias("member"))
    own = F.when(F.col("alone"), F.array().cast(STEP)).otherwise(F.array(_siblings(F.col("run"), F.col("member.low"))))
    return rows.select(
        F.col("member.key").alias(key), F.col("member.digest").alias("leaf"), "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.concat(own, "steps", "upper_steps").alias("proof"), *[F.col("member.carried")[name].alias(name) for name in carry],
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
