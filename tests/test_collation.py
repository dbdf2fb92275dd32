"""The star with text compared without regard to case and trailing spaces, against
the exact star over reports whose text was folded beforehand."""

from pyspark.sql import functions as F

from stellate import jobs, schema
from stellate.plans import clean
from stellate.plans.star import Star
from stellate.sources.tables import load
from support import scale_dir


def _folded_star(spark, raw):
    kept_as_is = (schema.UNKNOWN, schema.MINOR_DAMAGE_LABEL)

    @F.udf("string")
    def fold(text):
        if text is None:
            return None
        folded = "".join(c.lower() for c in text).rstrip(" ")
        return next((k for k in kept_as_is if k.lower() == folded), folded)

    folded = raw.withColumns({c: fold(c) for c, t in raw.dtypes if t == "string"})
    star = Star(spark, clean.clean_incidents(folded))
    groups = {r.group_name: r.group_name_id for r in star["dim_group_names"].collect()}
    names = {r.incident_id: r.group_name for r in star.kept.collect()}
    return sorted(
        (r.incident_id, r.src_row_id, r.state_id, r.city_id, groups.get(names[r.incident_id]) if names[r.incident_id] else None)
        for r in star["keyed_incidents"].collect()
    )


def test_star_equals_the_star_of_folded_text(spark, out_dir):
    raw = load(spark, scale_dir("odd"), "incident_reports")
    found = jobs.case_insensitive_star(spark, scale_dir("odd"), out_dir)
    expected = _folded_star(spark, raw)
    got = sorted(map(tuple, found.collect()), key=lambda r: r[0])
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert got == expected and len(got) < jobs.clean_incidents(spark, scale_dir("odd")).count()
