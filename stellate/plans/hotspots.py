"""Areas where incidents concentrate, for the map of the global view.

The map is cut into cells of a tenth of a degree. A cell is hot when it holds
``min_ratio`` times the average of all cells with incidents, and hot cells that touch,
at a corner too or across the 180th meridian, make up one hotspot of any extent.
Everything after the first count works on cells, of which the globe has 6.5 million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.components import components
from stellate.sources.tables import stored

PER_DEGREE = 10
AROUND = 360 * PER_DEGREE
# Half of the eight neighbours; the other half sees the cell as its neighbour.
NEIGHBOURS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def incident_cells(kept: DataFrame) -> DataFrame:
    """Incidents, deaths and lowest incident_id of every cell: ``row`` counts from the
    equator, ``col`` eastwards from the 180th meridian. Incidents without a valid place are left out."""
    located = kept.filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    col = F.pmod(F.floor(F.col("longitude") * PER_DEGREE) + AROUND // 2, F.lit(AROUND))
    return located.groupBy(F.floor(F.col("latitude") * PER_DEGREE).alias("row"), col.alias("col")).agg(
        F.count("*").alias("incidents"), F.sum("n_kills").cast("long").alias("deaths"), F.min("incident_id").alias("first_id")
    )


def incident_hotspots(kept: DataFrame, min_ratio: int = 3) -> DataFrame:
    """Every hotspot with its cells, incidents, deaths and the middle of its busiest cell."""
    cells = stored(incident_cells(kept), "incident_cells")
    totals = cells.agg(F.count("*").alias("cells"), F.sum("incidents").alias("incidents")).first()
    hot = cells.filter(F.col("incidents") * totals["cells"] >= min_ratio * (totals["incidents"] or 0))
    hot = stored(hot.withColumn("node", F.col("row") * AROUND + F.col("col")), "hot_cells")

    beside = F.array(*[(F.col("row") + r) * AROUND + F.pmod(F.col("col") + c, F.lit(AROUND)) for r, c in NEIGHBOURS])
    links = hot.select("node", F.explode(beside).alias("b")).join(hot.select(F.col("node").alias("b")), "b").select("node", "b")
    grouped = hot.join(components(links), "node", "left").groupBy(F.coalesce("component", "node"))
    busiest = F.min(F.struct(-F.col("incidents"), "row", "col")).alias("busiest")
    latitude = (F.col("busiest.row") * 2 + 1) / (2 * PER_DEGREE)
    longitude = (F.col("busiest.col") * 2 + 1 - AROUND) / (2 * PER_DEGREE)
    return grouped.agg(
        F.min("first_id").alias("hotspot_id"), F.count("*").alias("cells"), F.sum("incidents").alias("incidents"),
        F.sum("deaths").alias("deaths"), busiest,
    ).select("hotspot_id", "cells", "incidents", "deaths", latitude.alias("latitude"), longitude.alias("longitude"))
