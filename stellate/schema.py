"""Column layout of the raw incident table and of the kept-incident table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 54 raw columns in file order, as CSV exports name them in their header.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("country_id", "int"),
    ("country", "string"),
    ("region_id", "int"),
    ("region", "string"),
    ("state", "string"),
    ("city", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("location_description", "string"),
    ("summary", "string"),
    ("success", "int"),
    ("suicide", "int"),
    ("attack_type_id", "int"),
    ("attack_type", "string"),
    ("attack_type2_id", "int"),
    ("attack_type2", "string"),
    ("attack_type3_id", "int"),
    ("attack_type3", "string"),
    ("target_type_id", "int"),
    ("target_type", "string"),
    ("target_subtype_id", "int"),
    ("target_subtype", "string"),
    ("group_name", "string"),
    ("motive", "string"),
    ("guncertain1", "int"),
    ("individual", "int"),
    ("n_perps", "int"),
    ("n_perps_captured", "int"),
    ("weap_type1_id", "int"),
    ("weap_type1", "string"),
    ("weap_subtype1_id", "int"),
    ("weap_subtype1", "string"),
    ("weap_type2_id", "int"),
    ("weap_type2", "string"),
    ("weap_subtype2_id", "int"),
    ("weap_subtype2", "string"),
    ("weap_detail", "string"),
    ("n_kills", "int"),
    ("n_wounded", "int"),
    ("prop_dam", "int"),
    ("prop_dam_extent_id", "int"),
    ("prop_dam_extent", "string"),
    ("prop_value", "double"),
    ("prop_dam_desc", "string"),
    ("hostkid_outcome_id", "int"),
    ("hostkid_outcome", "string"),
    ("country2_id", "int"),
    ("country2", "string"),
    ("hostkid", "int"),
    ("alternative_id", "int"),
    ("alternative", "string"),
]

RAW_NAMES = [name for name, _ in RAW_COLUMNS]

# Columns the cleaning drops without reading them.
UNUSED_COLUMNS = ["country2_id", "country2", "hostkid", "alternative_id", "alternative"]

# Columns that identify one incident: two reports equal in all of them are copies.
INCIDENT_KEY = [
    "date",
    "country_id",
    "region_id",
    "state",
    "city",
    "latitude",
    "longitude",
    "summary",
    "attack_type_id",
    "attack_type2_id",
    "attack_type3_id",
    "target_type_id",
    "target_subtype_id",
    "group_name",
    "weap_type1_id",
    "weap_subtype1_id",
    "weap_type2_id",
    "weap_subtype2_id",
    "weap_detail",
    "n_kills",
    "n_wounded",
    "prop_dam_extent_id",
    "prop_value",
    "hostkid_outcome_id",
]

# Label that marks a minor property damage whatever code the report carries,
# and the code it is given.
MINOR_DAMAGE_LABEL = "Minor (likely < $1 million)"
MINOR_DAMAGE_CODE = 3

# Sentinel meaning "not known" in state and city.
UNKNOWN = "Unknown"

_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}


def raw_schema(with_ids: bool = True) -> T.StructType:
    """Schema of one raw report; with_ids adds src_row_id first and loaded_at last."""
    fields = [T.StructField(n, _TYPES[t], True) for n, t in RAW_COLUMNS]
    if with_ids:
        fields = (
            [T.StructField("src_row_id", T.LongType(), False)]
            + fields
            + [T.StructField("loaded_at", T.TimestampType(), False)]
        )
    return T.StructType(fields)


def kept_columns() -> list[str]:
    """Column order of the kept-incident table."""
    body = [n for n in RAW_NAMES if n not in UNUSED_COLUMNS and n not in ("year", "month", "day")]
    return ["incident_id", "src_row_id", "date", "year", "month", "day"] + body + ["loaded_at"]


# The incident fact: (output name, source column of the kept-incident table).
FACT_COLUMNS: list[tuple[str, str]] = [
    ("incident_id", "incident_id"),
    ("date", "date"),
    ("country_id", "country_id"),
    ("region_id", "region_id"),
    ("state_id", "state_id"),
    ("city_id", "city_id"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("location_description", "location_description"),
    ("summary", "summary"),
    ("success", "success"),
    ("suicide", "suicide"),
    ("attack_type_id", "attack_type_id"),
    ("attack_type2_id", "attack_type2_id"),
    ("attack_type3_id", "attack_type3_id"),
    ("target_type_id", "target_type_id"),
    ("target_subtype_id", "target_subtype_id"),
    ("group_name", "group_name"),
    ("motive", "motive"),
    ("guncertain", "guncertain1"),
    ("individual", "individual"),
    ("n_perps", "n_perps"),
    ("n_perps_captured", "n_perps_captured"),
    ("weap_type1_id", "weap_type1_id"),
    ("weap_subtype1_id", "weap_subtype1_id"),
    ("weap_type2_id", "weap_type2_id"),
    ("weap_subtype2_id", "weap_subtype2_id"),
    ("weap_detail", "weap_detail"),
    ("n_kills", "n_kills"),
    ("n_wounded", "n_wounded"),
    ("prop_dam", "prop_dam"),
    ("prop_dam_extent_id", "prop_dam_extent_id"),
    ("prop_value", "prop_value"),
    ("prop_dam_desc", "prop_dam_desc"),
    ("hostkid_outcome_id", "hostkid_outcome_id"),
]
