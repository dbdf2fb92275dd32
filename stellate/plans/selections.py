"""Saved dashboard selections: totals, titles and every card per selection.

A selection keeps the incidents whose country, group, year, primary attack
type and target type are in its lists (a NULL list sets no condition, an
empty list keeps nothing). Incidents are first aggregated into cells, one per
distinct (country, group, year, attack type, target type). Each selection
then meets the cells through an equi-join on one of its lists (the most
selective one given; an unfiltered selection joins a single key that every
cell carries), and its other lists are checked on the joined rows. The
selection side is small and its size is checked before it is broadcast, so the
cells are never shuffled by selection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.columns import cleared_slots
from stellate import captions as C
from stellate.functions.text import share_percent, single_value, text, whole_percent_text
from stellate.operators.members import label_at_rank, ranked_members
from stellate.plans import measures as M
from stellate.plans.cells import SUMS, ViewTables, filled_slots
from stellate.plans.star import ATTACK_SLOTS

# (dimension, selection list column, incident column), most selective first.
DIMENSIONS = [
    ("country", "country_ids", "country_id"),
    ("group", "group_names", "group_name"),
    ("attack", "attack_type_ids", "attack_type_id"),
    ("target", "target_type_ids", "target_type_id"),
    ("year", "years", "year"),
]
# The charts of a selection and the incident column each of them is drawn by.
CHARTS = [("country", "country_id"), ("group", "group_name"), ("year", "year"),
          ("attack_type", "attack_type_id"), ("target_type", "target_type_id")]
CELL_KEYS = [column for _, _, column in DIMENSIONS]
ALL = "all"


def normalized_selections(selections: DataFrame) -> DataFrame:
    """Selections with repeated list values removed."""
    return selections.select(
        "selection_id", "view", *[F.array_distinct(lst).alias(lst) for _, lst, _ in DIMENSIONS]
    )


def incident_cells(kept: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Kept incidents aggregated per (country, group, year, attack, target),
    and per ``extra`` columns when a breakdown needs them.

    bridge_rows sums each incident's filled attack slots after repeats are
    cleared, which is its number of attack-bridge rows.
    """
    extra = extra or []
    per_incident = kept.select(
        "country_id", "group_name", F.year("date").alias("year"), "attack_type_id", "target_type_id", "n_kills",
        "hostkid_outcome_id", *extra, filled_slots().alias("bridge_rows"),
    )
    return per_incident.groupBy(*CELL_KEYS, *extra).agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.sum("n_kills").cast("long").alias("deaths"),
        F.count("hostkid_outcome_id").cast("long").alias("kidnapped"),
        F.sum("bridge_rows").cast("long").alias("bridge_rows"),
    )


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in SUMS]


def _keyed_selections(selections: DataFrame, used: list[tuple[str, str, str]]) -> DataFrame:
    """One row per (selection, driving key). The driving list is the first
    non-NULL list among ``used``; a selection with none gets the key 'all:'."""
    def prefixed(name: str):
        return lambda x: F.concat(F.lit(name + ":"), x.cast("string"))

    keys = None
    for name, lst, _ in used:
        values = F.transform(lst, prefixed(name))
        keys = F.when(F.col(lst).isNotNull(), values) if keys is None else keys.when(F.col(lst).isNotNull(), values)
    everything = F.array(F.lit(ALL + ":"))
    keys = everything if keys is None else keys.otherwise(everything)
    return selections.select("selection_id", F.explode(keys).alias("_key"))


def selection_sums(cells: DataFrame, selections: DataFrame, apply: list[str], by: list[str]) -> DataFrame:
    """Per selection (and ``by`` columns): sums of the cells that meet the
    selection's lists of the dimensions in ``apply``; other lists are lifted.

    Filtered selections join the cells on their driving list and check the
    other lists on the joined rows; unfiltered selections read one global
    aggregate of the cells.
    """
    used = [d for d in DIMENSIONS if d[0] in apply]
    keyed = _keyed_selections(selections, used)
    cell_keys = [F.concat(F.lit(name + ":"), F.col(column).cast("string")) for name, _, column in used]
    parts = []
    if cell_keys:
        keyed_cells = cells.withColumn("_key", F.explode(F.array(*cell_keys)))
        joined = keyed_cells.join(keyed.filter(F.col("_key") != ALL + ":"), "_key")
        joined = joined.join(selections.select("selection_id", *[lst for _, lst, _ in used]), "selection_id")
        for _, lst, column in used:
            joined = joined.filter(
                F.col(lst).isNull() | F.coalesce(F.array_contains(lst, F.col(column)), F.lit(False))
            )
        parts.append(joined.groupBy("selection_id", *by).agg(*_sums()))
    # The key is generated per row, not a literal, so the join with the
    # unfiltered selections stays a hash join on the key.
    overall = cells.groupBy(*by).agg(*_sums()).withColumn("_key", F.explode(F.array(F.lit(ALL + ":"))))
    unfiltered = keyed.filter(F.col("_key") == ALL + ":").select("selection_id", "_key")
    parts.append(overall.join(unfiltered, "_key").select("selection_id", *by, *SUMS))
    return reduce(DataFrame.unionByName, parts)


def selection_totals(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Incidents, deaths and kidnapping share per selection."""
    sums = selection_sums(cells, selections, [d for d, _, _ in DIMENSIONS], [])
    joined = selections.select("selection_id").join(sums, "selection_id", "left")
    return joined.select(
        "selection_id", F.col("incidents").cast("long"), F.col("deaths").cast("long"),
        share_percent(F.col("kidnapped"), F.col("bridge_rows")).alias("kidnapping_pct"),
    )


def selection_breakdown_by_city(kept: DataFrame, selections: DataFrame) -> DataFrame:
    """Incidents and deaths per city name (NULL for unknown) for every saved
    selection, all of its lists applied."""
    cells = incident_cells(kept, extra=["city"])
    sums = selection_sums(cells, selections, [d for d, _, _ in DIMENSIONS], ["city"])
    return sums.select("selection_id", "city", F.col("incidents").cast("long"), F.col("deaths").cast("long"))


def selection_charts(kept: DataFrame, selections: DataFrame) -> DataFrame:
    """Incidents and deaths of every saved selection by country, group, year,
    attack type and target type: one row per chart and member found.

    Each cell is turned into one row per chart before it meets the selections,
    so a single join serves all charts and only (chart, member) sums are shuffled.
    """
    bars = [F.struct(F.lit(name).alias("chart"), F.col(column).cast("string").alias("member")) for name, column in CHARTS]
    cells = incident_cells(kept).select("*", F.inline(F.array(*bars)))
    sums = selection_sums(cells, selections, [d for d, _, _ in DIMENSIONS], ["chart", "member"])
    return sums.select("selection_id", "chart", "member", F.col("incidents").cast("long"), F.col("deaths").cast("long"))


def selection_attack_ranks_via_bridge(kept: DataFrame, selections: DataFrame, attack_types: DataFrame) -> DataFrame:
    """Every attack type's incidents, deaths and rank by deaths in each saved
    selection, an incident counting under all of its attack types.

    The selection's own attack types do not filter incidents; they decide which
    types are visible, and the shares of deaths are taken over those.
    """
    types = F.array_distinct(F.array_compact(F.array(*ATTACK_SLOTS)))
    no_type = F.lit(None).cast("int")
    by_type = kept.withColumn("_type", F.explode(types)).withColumns(
        {"attack_type_id": F.col("_type"), **{slot: no_type for slot in ATTACK_SLOTS[1:]}}
    )
    others = [d for d, _, _ in DIMENSIONS if d != "attack"]
    sums = selection_sums(incident_cells(by_type), selections, others, ["attack_type_id"])
    ranks = ranked_members(sums, selections, attack_types, ["selection_id"], "attack_type_id", "deaths", "attack_rank")
    shown = F.col("attack_type_ids").isNull() | F.coalesce(
        F.array_contains("attack_type_ids", F.col("attack_type_id")), F.lit(False)
    )
    full = (
        ranks.join(sums.select("selection_id", "attack_type_id", "incidents"), ["selection_id", "attack_type_id"], "left")
        .join(selections.select("selection_id", "attack_type_ids"), "selection_id")
        .withColumn("visible", shown)
    )
    total = F.sum(F.when(F.col("visible"), F.col("deaths"))).over(Window.partitionBy("selection_id"))
    share = F.when(F.col("visible") & (total != 0), F.col("deaths") / total * 100)
    return full.select(
        "selection_id", "attack_type_id", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
        F.col("deaths").cast("long"), "attack_rank", "visible", share.alias("death_pct"),
    )


def selection_titles(selections: DataFrame, countries: DataFrame, groups: DataFrame, dates: DataFrame) -> DataFrame:
    """The single selected country, group and year of each selection and the view titles."""
    sel = selections.select("selection_id", "country_ids", "group_names", "years")
    # Visible country rows: those listed, or every row when the list is NULL.
    listed = sel.filter(F.col("country_ids").isNotNull()).select(
        "selection_id", F.explode("country_ids").alias("country_id")
    )
    listed_stats = listed.join(countries.select("country_id", "country"), "country_id").groupBy("selection_id").agg(
        F.count(F.lit(1)).alias("_rows"), single_value(F.col("country")).alias("_country")
    )
    everything = countries.agg(F.count(F.lit(1)).alias("_rows"), single_value(F.col("country")).alias("_country"))
    group_names = groups.select(F.col("group_name").alias("_group"))
    group_stats = (
        sel.select("selection_id", F.explode("group_names").alias("_group"))
        .join(group_names, "_group", "left_semi")
        .groupBy("selection_id")
        .agg(F.count_distinct("_group").alias("_n_groups"), F.max("_group").alias("_one_group"))
    )
    years = dates.select(F.col("year").alias("_year")).distinct()
    year_stats = (
        sel.select("selection_id", F.explode("years").alias("_year"))
        .join(years, "_year", "left_semi")
        .groupBy("selection_id")
        .agg(F.count_distinct("_year").alias("_n_years"), F.max("_year").alias("_one_year"))
    )
    joined = sel.join(listed_stats, "selection_id", "left").join(group_stats, "selection_id", "left").join(
        year_stats, "selection_id", "left"
    )
    unfiltered = F.col("country_ids").isNull()
    rows = F.when(unfiltered, everything.select("_rows").scalar()).otherwise(F.coalesce(F.col("_rows"), F.lit(0)))
    country = F.when(unfiltered, everything.select("_country").scalar()).otherwise(F.col("_country"))
    group = F.when(F.col("_n_groups") == 1, F.col("_one_group"))
    year = F.when(F.col("_n_years") == 1, F.col("_one_year"))
    many = rows > 1
    return joined.select(
        "selection_id",
        country.alias("country"),
        group.alias("group_name"),
        year.cast("int").alias("year"),
        text(C.COUNTRY_TITLE, country).alias("country_title"),
        text(group, C.GROUP_TITLE).alias("group_title"),
        F.when(many, F.lit(C.GLOBAL_BY_CITY))
        .otherwise(text(C.IN_COUNTRY, country, C.BY_CITY)).alias("city_title"),
        F.when(many, F.lit(C.GLOBAL_BY_YEAR))
        .otherwise(text(C.IN_COUNTRY, country, C.BY_YEAR)).alias("year_title"),
        F.when(many, text(group, C.GROUP_BY_YEAR))
        .otherwise(text(C.IN_COUNTRY, country, C.BY_YEAR)).alias("group_year_title"),
    )


def _member_cards(cells: DataFrame, selections: DataFrame, dim: DataFrame, member: tuple[str, str, str],
                  lifted: str, visible_list: str, prefix: str) -> DataFrame:
    """Rank every member by deaths with its own filter lifted; keep only the
    members the selection shows for the label and the shares."""
    code, label, rank_name = member
    others = [d for d, _, _ in DIMENSIONS if d != lifted]
    deaths = selection_sums(cells.filter(F.col(code).isNotNull()), selections, others, [code]).select(
        "selection_id", code, "deaths"
    )
    ranks = ranked_members(deaths, selections, dim, ["selection_id"], code, "deaths", rank_name)
    shown = ranks.join(selections.select("selection_id", visible_list), "selection_id").filter(
        F.col(visible_list).isNull() | F.coalesce(F.array_contains(visible_list, F.col(code)), F.lit(False))
    ).drop(visible_list)
    top = label_at_rank(shown, dim, ["selection_id"], code, label, rank_name, 1, f"top_{prefix}")
    shares = shown.groupBy("selection_id").agg(F.max("deaths").alias("_m"), F.sum("deaths").alias("_t"))
    out = shares.select("selection_id", whole_percent_text(F.col("_m"), F.col("_t"), C.SHARE_SUFFIX).alias(f"top_{prefix}_pct"))
    out = out.join(top, "selection_id", "left")
    if prefix == "attack":
        top2 = shown.groupBy("selection_id").agg(F.sum(F.when(F.col(rank_name) <= 2, F.col("deaths"))).alias("_top2"))
        first = label_at_rank(shown, dim, ["selection_id"], code, label, rank_name, 1, "_first")
        second = label_at_rank(shown, dim, ["selection_id"], code, label, rank_name, 2, "_second")
        out = out.join(top2, "selection_id", "left").join(first, "selection_id", "left").join(
            second, "selection_id", "left"
        ).withColumn("top2_attacks", text(F.col("_first"), C.TOP_TWO_JOIN, F.col("_second"))).drop("_first", "_second")
    return out


def selection_cards(tables: ViewTables, selections: DataFrame, dates: DataFrame) -> DataFrame:
    """Every card and caption of the dashboard for each selection.

    Totals use all of the selection's lists. Attack cards rank every attack
    type with the attack list lifted and show only the listed types; target
    cards do the same for target types. The two-leading-attacks share divides
    by deaths with the target list lifted. Worst-incident cards are all-time,
    so only the country (group) list applies to them.
    """
    sel = normalized_selections(selections)
    cells = tables.cells.groupBy(*CELL_KEYS).agg(*_sums())
    totals = selection_totals(cells, sel)
    attack = _member_cards(cells, sel, tables.attack_types, M.ATTACK, "attack", "attack_type_ids", "attack")
    target = _member_cards(cells, sel, tables.target_types, M.TARGET, "target", "target_type_ids", "target")
    denominator = selection_sums(
        cells.filter(F.col("target_type_id").isNotNull()), sel, [d for d, _, _ in DIMENSIONS if d != "target"], []
    ).select("selection_id", F.col("deaths").alias("_den"))
    titles = selection_titles(sel, tables.countries, tables.groups, dates)

    worst_cards = _cards_in_list(
        tables.deadliest_by_country(), sel, "country_ids", "country_id",
        {"_city": F.max("city"), "_date": F.max("date"), "_deaths": F.max("n_kills")},
    )
    group_cards = _cards_in_list(
        tables.deadliest_by_group().filter("group_name IS NOT NULL"), sel, "group_names", "group_name",
        {"_gcity": F.max("city"), "_gdate": F.max("date"), "_gdeaths": F.max("n_kills"),
         "group_worst_summary": F.max("summary")},
    )

    joined = (
        sel.select("selection_id", "view")
        .join(totals, "selection_id", "left")
        .join(attack, "selection_id", "left")
        .join(target, "selection_id", "left")
        .join(denominator, "selection_id", "left")
        .join(titles, "selection_id", "left")
        .join(worst_cards, "selection_id", "left")
        .join(group_cards, "selection_id", "left")
    )
    return joined.select(
        "selection_id", "view", "incidents", "deaths", "kidnapping_pct",
        # A selection that shows no member gets the bare suffixes, like any blank share.
        "top_attack", F.coalesce(F.col("top_attack_pct"), F.lit(C.SHARE_SUFFIX)).alias("top_attack_pct"),
        whole_percent_text(F.col("_top2"), F.col("_den"), C.TOP_TWO_SUFFIX).alias("top2_attack_pct"),
        F.coalesce(F.col("top2_attacks"), F.lit(C.TOP_TWO_JOIN)).alias("top2_attacks"),
        "top_target", F.coalesce(F.col("top_target_pct"), F.lit(C.SHARE_SUFFIX)).alias("top_target_pct"),
        "country", "group_name", "year", "country_title", "group_title", "city_title", "year_title",
        "group_year_title",
        text(C.WORST_IN, F.col("country")).alias("worst_title"),
        text(C.CITY_CARD, F.col("_city")).alias("worst_city"),
        text(C.DATE_CARD, F.date_format("_date", "yyyy-MM-dd")).alias("worst_date"),
        text(C.DEATHS_CARD, F.col("_deaths")).alias("worst_deaths"),
        text(C.WORST_BY, F.col("group_name")).alias("group_worst_title"),
        text(C.CITY_CARD, F.col("_gcity")).alias("group_worst_city"),
        text(C.DATE_CARD, F.date_format("_gdate", "yyyy-MM-dd")).alias("group_worst_date"),
        text(C.DEATHS_CARD, F.col("_gdeaths")).alias("group_worst_deaths"),
        "group_worst_summary",
    )


def _cards_in_list(rows: DataFrame, selections: DataFrame, list_col: str, column: str,
                   aggs: dict[str, Column]) -> DataFrame:
    """Per selection, the card aggregates over the summary rows whose value is
    in the selection's list; over all rows (one scalar each) when the list is NULL."""
    listed = selections.filter(F.col(list_col).isNotNull()).select(
        "selection_id", F.explode(list_col).alias(column)
    ).distinct()
    per_selection = rows.join(listed, column).groupBy("selection_id").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    overall = rows.agg(*[agg.alias(name) for name, agg in aggs.items()])
    joined = selections.select("selection_id", list_col).join(per_selection, "selection_id", "left")
    unfiltered = F.col(list_col).isNull()
    return joined.select(
        "selection_id",
        *[F.when(unfiltered, overall.select(name).scalar()).otherwise(F.col(name)).alias(name) for name in aggs],
    )


def slice_incidents(
    kept: DataFrame, selection: dict[str, list | None], ignore: tuple[str, ...] = (), attack_via: str = "primary"
) -> DataFrame:
    """Kept incidents under one selection given as {column: allowed values}.

    Values of one column are alternatives, columns must all hold; a column
    mapped to None sets no condition, an empty list keeps nothing, and the
    columns named in ``ignore`` are lifted. ``year`` means the year of the
    date. For ``attack_type_id``, ``attack_via='bridge'`` keeps an incident
    when any of its attack slots (repeats cleared) is selected, instead of
    only the primary slot.
    """
    if attack_via not in ("primary", "bridge"):
        raise ValueError("attack_via is 'primary' or 'bridge'")
    df = kept.withColumn("_year", F.year("date"))
    for column, values in selection.items():
        if values is None or column in ignore:
            continue
        values = list(dict.fromkeys(values))
        if not values:
            return df.limit(0).drop("_year")
        if column == "year":
            test = F.col("_year").isin(*values)
        elif column == "attack_type_id" and attack_via == "bridge":
            slots = F.array(*cleared_slots(ATTACK_SLOTS))
            test = F.arrays_overlap(F.filter(slots, lambda s: s.isNotNull()), F.array(*[F.lit(v) for v in values]))
        else:
            test = F.col(column).isin(*values)
        df = df.filter(F.coalesce(test, F.lit(False)))
    return df.drop("_year")
