"""Customer district history (SCD type 4): current district in the dimension,
closed intervals in ``dimclientehistorico``.

Change messages are de-duplicated, repaired against the gazetteer and
reduced to one message per customer and day before any window runs, so a
customer's window holds at most one row per calendar day.

Messages may come late. The warehouse keeps the district of every day that a message
spoke of, also where it repeats the day before, because a later message can fall in
between. A new feed is merged into these days, the intervals of its customers are formed
anew, and only the difference is written: intervals that no longer hold are withdrawn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.operators.lookups import UNKNOWN_DISTRICT, repair_district
from armazem.operators.merge import keep_first, new_rows
from armazem.session import save_rows
from armazem.sources.warehouse import WITHDRAWN, Warehouse, new_run_id


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per mudanca_id: the copy that arrived first."""
    return keep_first(changes, "mudanca_id", F.struct("recebido_em", "alterado_em"))


def usable_changes(changes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """De-duplicated messages with a repaired, known district (``distrito``)."""
    d = repair_district(dedupe_changes(changes), gazetteer, out="_rep", fallback=UNKNOWN_DISTRICT)
    return d.where(F.col("_rep") != UNKNOWN_DISTRICT).drop("distrito").withColumnRenamed("_rep", "distrito")


@dataclass
class DistrictHistory:
    current: DataFrame  # cliente_id (sk), distrito, data_inicio of the current district
    history: DataFrame  # cliente_id, data_inicio, data_fim, distrito


def _last_of_day(days: DataFrame) -> DataFrame:
    """The latest change of each customer and day."""
    last = F.max_by(F.struct("distrito", "alterado_em", "mudanca_id"), F.struct("alterado_em", "mudanca_id")).alias("_last")
    return days.groupBy("sk", "dia").agg(last).select("sk", "dia", "_last.*")


def district_days(changes: DataFrame, gazetteer: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """District per SK and day with usable messages: ``sk, dia, distrito, alterado_em, mudanca_id``."""
    msgs = usable_changes(changes, gazetteer)
    keys = crosswalk.where(F.col("source") == "online").select(F.col("source_id").cast("bigint").alias("cliente_id"), "sk")
    return _last_of_day(msgs.join(keys, "cliente_id").withColumn("dia", F.to_date("alterado_em")))


def district_intervals(days: DataFrame) -> DistrictHistory:
    """Current district and closed intervals per SK; days that repeat the district before them are dropped."""
    w = Window.partitionBy("sk").orderBy("dia")
    kept = days.withColumn("_prev", F.lag("distrito").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("distrito"))
    )
    kept = kept.withColumn("_next", F.lead("dia").over(w))
    history = kept.where(F.col("_next").isNotNull()).select(
        F.col("sk").alias("cliente_id"), F.col("dia").alias("data_inicio"), F.col("_next").alias("data_fim"), "distrito"
    )
    current = kept.where(F.col("_next").isNull()).select(F.col("sk").alias("cliente_id"), "distrito", F.col("dia").alias("data_inicio"))
    return DistrictHistory(current, history)


def district_history(changes: DataFrame, gazetteer: DataFrame, crosswalk: DataFrame) -> DistrictHistory:
    """Kept district days per SK: the last message of each day, consecutive repeats dropped."""
    return district_intervals(district_days(changes, gazetteer, crosswalk))


def apply_district_changes(dimcliente: DataFrame, hist: DistrictHistory) -> DataFrame:
    """The customer dimension with each changed customer's district set to its current value."""
    cur = hist.current.select("cliente_id", F.col("distrito").alias("_cur"))
    return dimcliente.join(cur, "cliente_id", "left").withColumn("distrito", F.coalesce("_cur", "distrito")).drop("_cur")


def load_district_history(
    spark: SparkSession, changes: DataFrame, gazetteer: DataFrame, root: str, run_id: str | None = None
) -> DataFrame:
    """Merge a feed of change messages into a published warehouse as one new run.

    Returns the intervals that the feed changes: ``cliente_id, data_inicio, data_fim,
    distrito`` and ``change``, which is 'withdrawn' for an interval that no longer holds and
    'added' for a new one. Those of customers in the dimension are applied to
    ``dimclientehistorico``, and ``dimcliente`` gets a new version of every customer whose
    current district changed. Only customers of the feed are read and formed anew; the order
    in which feeds arrive makes no difference, and the same feed again changes nothing.
    """
    wh = Warehouse(spark, root)
    run = run_id or new_run_id()
    # Erased customers take no part, so that a feed can't bring their district back.
    customers = wh.read_crosswalk().join(wh.read_erased().withColumnRenamed("cliente_id", "sk"), "sk", "left_anti")
    new = save_rows(district_days(changes, gazetteer, customers))
    stored = save_rows(_last_of_day(wh.read_district_days().join(new.select("sk").distinct(), "sk", "left_semi")))
    merged = save_rows(_last_of_day(stored.unionByName(new)))
    before, after = district_intervals(stored), district_intervals(merged)
    columns = before.history.columns
    change = lambda rows, others, name: rows.join(others, columns, "left_anti").withColumn("change", F.lit(name))
    changed = save_rows(
        change(before.history, after.history, "withdrawn").unionByName(change(after.history, before.history, "added"))
    )

    dim = wh.read("dimcliente")
    listed = changed.join(dim.select("cliente_id"), "cliente_id", "left_semi")
    added, gone = listed.where("change = 'added'"), listed.where("change = 'withdrawn'")
    # An added interval takes the place of the stored one that starts on the same day.
    gone = new_rows(gone, added, ["cliente_id", "data_inicio"]).withColumn(WITHDRAWN, F.lit(True))
    wh.append("dimclientehistorico", added.withColumn(WITHDRAWN, F.lit(False)).unionByName(gone), run)
    updated = apply_district_changes(dim, after)
    wh.append("dimcliente", save_rows(updated.join(dim, list(dim.columns), "left_anti").select(*dim.columns)), run)
    wh.save_district_days(merged.join(stored, list(merged.columns), "left_anti"), run)
    wh.publish(run, None)
    return changed
