"""Conformed dimensions shared by both facts: sales zones and the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions.dates import calendar_columns
from armazem.operators.keys import number_rows
from armazem.operators.lookups import UNKNOWN_DISTRICT
from armazem.operators.merge import distinct_values

ZONE_PREFIX = "Zona "


def dim_zone(
    districts: Sequence[DataFrame],
    stored: DataFrame | None = None,
) -> DataFrame:
    """New zone rows for districts in first-seen order.

    ``districts`` are frames ``(distrito, _order)`` in source priority order;
    the order within a frame is its ``_order`` column (any orderable type).
    Null and 'Desconhecido' are not districts. Stored zones keep their ids;
    new districts are numbered after the stored maximum.
    """
    seen = None
    for rank, d in enumerate(districts):
        # Order key (source rank, numeric order, (file, line) order); each
        # source fills the slot of its own order type.
        if d.schema["_order"].dataType.typeName() in ("long", "integer"):
            part = d.select(
                "distrito",
                F.struct(F.lit(rank).alias("r"), F.col("_order").cast("long").alias("n"), F.lit(None).cast("struct<ficheiro:string,linha:bigint>").alias("s")).alias("_first"),
            )
        else:
            part = d.select(
                "distrito",
                F.struct(F.lit(rank).alias("r"), F.lit(None).cast("long").alias("n"), F.col("_order").cast("struct<ficheiro:string,linha:bigint>").alias("s")).alias("_first"),
            )
        seen = part if seen is None else seen.unionByName(part)
    firsts = (
        seen.where(F.col("distrito").isNotNull() & (F.col("distrito") != UNKNOWN_DISTRICT))
        .groupBy("distrito")
        .agg(F.min("_first").alias("_first"))
    )
    offset = 0
    if stored is not None:
        firsts = firsts.join(stored.select("distrito"), "distrito", "left_anti")
        offset = stored.agg(F.max("zona_id")).first()[0] or 0
    numbered = number_rows(firsts, ["_first"], "zona_id", offset)
    return numbered.select("zona_id", F.concat(F.lit(ZONE_PREFIX), F.col("distrito")).alias("nome"), "distrito")


def observed_dates(frames: Sequence[DataFrame]) -> DataFrame:
    """Distinct non-null dates of the given single-column frames."""
    return distinct_values(frames, "data")


def calendar_rows(dates: DataFrame) -> DataFrame:
    """Weekday, ISO week, month, quarter and calendar year for each date."""
    return dates.select("data", *calendar_columns("data"))


def dim_calendar(observed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Calendar rows for observed dates not yet stored; gaps are not filled."""
    new = observed if stored is None else observed.join(stored.select("data"), "data", "left_anti")
    return calendar_rows(new)
