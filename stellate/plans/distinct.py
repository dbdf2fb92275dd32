"""How many distinct cities and groups are involved, at every level of place and time.

Distinct counts cannot be added up, sketches can: one is kept for every state and
year, and those of a country, a region or all years are united from them. An estimate
is about 1% off where names are very many, and next to exact where they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
PLACES = ["region_id", "country_id", "state"]


def name_sketches(kept: DataFrame) -> DataFrame:
    """Sketches of the city and group names of every state and year."""
    return kept.groupBy(*PLACES, F.year("date").alias("year")).agg(
        F.hll_sketch_agg("city", SKETCH_BITS).alias("cities"), F.hll_sketch_agg("group_name", SKETCH_BITS).alias("groups")
    )


def drilldown_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimates for the world (level 0), every region, country and state, for all
    years together and for each year."""
    kinds = dict(sketches.dtypes)
    members = [
        F.struct(
            F.lit(level).alias("level"),
            *[(F.col(c) if i < level else F.lit(None).cast(kinds[c])).alias(c) for i, c in enumerate(PLACES)],
            F.lit(all_years).alias("all_years"), (F.lit(None).cast("int") if all_years else F.col("year")).alias("year"),
        )
        for level in range(len(PLACES) + 1) for all_years in (True, False)
    ]
    united = sketches.select("cities", "groups", F.explode(F.array(*members)).alias("m")).select("m.*", "cities", "groups")
    keys = ["level", *PLACES, "all_years", "year"]
    estimates = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).cast("double").alias(f"{name}_estimate")
        for name in ("cities", "groups")
    ]
    return united.groupBy(*keys).agg(*estimates)
