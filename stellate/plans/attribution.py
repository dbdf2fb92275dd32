"""The likeliest group behind incidents of an unknown group.

Known incidents teach how often each group acts in a region, a country and ever
narrower settings of it. A narrow setting has few incidents, so its shares are drawn
towards those of the wider one around it:

    share(group, setting) = (incidents of the group there + weight * share(group, wider setting))
                            / (incidents there + weight)

How much a kind of setting can teach differs from data to data, so the weight is the
one with which every incident is predicted best from the others.
The work is done once for each setting and group seen in it, not for each incident:
where a group was never seen, the best one is the wider setting's best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate import schema
from stellate.sources.tables import stored

WEIGHTS = [4.0**i for i in range(10)]
# Every setting narrows the one before it.
SETTINGS = ["region_id", "country_id", "year", "city"]


def _best_weight(known: DataFrame, weights: list[float]) -> float:
    """The weight under which the incidents, each told from the others, are likeliest."""
    fits = [
        F.sum(F.col("n") * F.log((F.col("n") - 1 + w * F.col("wider_share")) / (F.col("total") - 1 + w))).alias(str(i))
        for i, w in enumerate(weights)
    ]
    fit = known.agg(*fits).first()
    return max(zip(fit, weights))[1]


def likeliest(rows: DataFrame, value: Column, settings: list[str], weights: list[float]) -> DataFrame | None:
    """For every combination of the columns ``settings``, each narrowing those before
    it, that occurs in the rows: ``setting`` (a struct of them) and the value of
    greatest share there, as ``best`` (share, value). Rows whose value is NULL teach
    nothing. The weight of the wider setting is chosen from ``weights`` (1 or more) at
    every step. Of equally likely values the greatest is taken; None if all are NULL."""
    cells = stored(rows.groupBy(*settings, value.alias("value")).agg(F.count("*").alias("n")), "setting_values")
    overall = cells.filter("value IS NOT NULL").groupBy("value").agg(F.sum("n").alias("n"))
    total = overall.agg(F.sum("n")).first()[0]
    if total is None:
        return None
    overall = overall.select("value", (F.col("n") / total).alias("wider_share"))
    top = overall.agg(F.max(F.struct("wider_share", "value")).alias("top")).first()["top"]
    seen = best = None
    for depth in range(1, len(settings) + 1):
        # Structs are equal when their fields are, NULLs included.
        setting = F.struct(*settings[:depth]).alias("setting")
        wider = F.struct(*settings[: depth - 1]).alias("wider") if best is not None else F.lit(None).alias("wider")
        here = cells.groupBy(setting, wider, "value").agg(F.sum("n").alias("n"))
        totals = here.groupBy("setting", "wider").agg(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("total"))
        known = here.filter("value IS NOT NULL").join(totals.select("setting", "total"), "setting")
        if best is not None:
            known = known.join(seen.select(F.col("setting").alias("wider"), "value", F.col("share").alias("wider_share")), ["wider", "value"])
            totals = totals.join(best.select(F.col("setting").alias("wider"), F.col("best").alias("wider_best")), "wider")
        else:
            known = known.join(overall, "value")
            totals = totals.withColumn("wider_best", F.struct(F.lit(top["wider_share"]).alias("share"), F.lit(top["value"]).alias("value")))
        known = stored(known, "setting_counts")
        weight = _best_weight(known, weights)
        share = (F.col("n") + weight * F.col("wider_share")) / (F.col("total") + weight)
        seen = stored(known.select("setting", "value", share.alias("share")), "setting_shares")
        # A value never seen here keeps what the wider setting lends it.
        lent = F.struct((F.col("wider_best.share") * weight / (F.col("total") + weight)).alias("share"), F.col("wider_best.value").alias("value"))
        tops = seen.groupBy("setting").agg(F.max(F.struct("share", "value")).alias("top"))
        best = stored(totals.join(tops, "setting", "left").select("setting", F.greatest("top", lent).alias("best")), "setting_best")
    return best


def unknown_group_attribution(kept: DataFrame, held_out: Column) -> DataFrame:
    """A suggested group and its probability for every incident without a named group,
    and for the named ones that are ``held_out`` of learning, so that the suggestions
    can be judged. Without a named incident to learn from there is no suggestion."""
    named = F.col("group_name").isNotNull() & (F.col("group_name") != schema.UNKNOWN)
    rows = kept.select("incident_id", "group_name", named.alias("named"), (named & held_out).alias("held_out"), *SETTINGS)
    best = likeliest(rows, F.when(F.col("named") & ~F.col("held_out"), F.col("group_name")), SETTINGS, WEIGHTS)
    asked = rows.filter("held_out OR NOT named").select("incident_id", "held_out", F.struct(*SETTINGS).alias("setting"))
    if best is None:
        return asked.limit(0).select("incident_id", "held_out", F.lit("").alias("suggested_group"), F.lit(0.0).alias("probability"))
    return asked.join(best, "setting").select(
        "incident_id", "held_out", F.col("best.value").alias("suggested_group"), F.col("best.share").alias("probability")
    )
