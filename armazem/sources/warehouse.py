"""Warehouse storage: Parquet tables written per run and published with a marker.

Layout below the warehouse root:

* ``tables/<name>/run_id=<id>/``   the rows each run appended to a table
* ``quarantine/entity=<e>/run_id=<id>/``   rejected rows with their reason
* ``closed/run_id=<id>/``   rejects that a later run has loaded or judged anew
* ``replaced/run_id=<id>/``   periods of sales that a run has loaded anew, and the runs it replaces there
* ``erased/run_id=<id>/``   keys of customers whose personal data was erased
* ``district_days/run_id=<id>/``   the last known district of a customer on a day
* ``registry/run_id=<id>/``, ``crosswalk/run_id=<id>/``   identity snapshots
* ``customer_sketches/run_id=<id>/``   distinct customers of a run's sales per month and district
* ``audit/run_id=<id>/``   per-stage row counts
* ``runs/``   one row per published run, written last

Readers only see runs listed in ``runs``, so a cycle that stops half-way
leaves nothing visible, and a retried cycle (with a new run id) produces the
same warehouse as an uninterrupted one. There is no transaction across
tables; publication is the commit point, assuming one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
MONEY = T.DecimalType(19, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, False) for n, t in fields])


TABLES: dict[str, T.StructType] = {
    "dimcliente": _schema(
        ("cliente_id", L), ("nome", S), ("email", S), ("data_nascimento", D), ("nif", L), ("genero", S), ("distrito", S)
    ),
    "dimproduto": _schema(
        ("produto_id", L), ("nome", S), ("marca", S), ("categoria", S), ("subcategoria", S), ("preco", MONEY)
    ),
    "dimcalendario": _schema(
        ("data", D), ("dia_semana", S), ("semana", I), ("mes", I), ("trimestre", I), ("ano", I)
    ),
    "dimzona": _schema(("zona_id", L), ("nome", S), ("distrito", S)),
    "dimfeedback": _schema(("feedback_id", L), ("top3termos", S), ("top3emocoes", S), ("_id", S)),
    "tfvendas": _schema(
        ("venda_id", L), ("produto_id", L), ("cliente_id", L), ("data", D), ("zona_id", L), ("fonte_id", I),
        ("quantidade", I), ("precounitario", MONEY),
    ),
    "tfreviews": _schema(
        ("produto_id", L), ("cliente_id", L), ("data", D), ("zona_id", L), ("feedback_id", L),
        ("polaridade", T.DecimalType(8, 2)), ("estrelas", I),
    ),
    "dimclientehistorico": _schema(("cliente_id", L), ("data_inicio", D), ("data_fim", D), ("distrito", S)),
}

# Primary keys of the warehouse tables; fact keys are all their key columns.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dimcliente": ("cliente_id",),
    "dimproduto": ("produto_id",),
    "dimcalendario": ("data",),
    "dimzona": ("zona_id",),
    "dimfeedback": ("feedback_id",),
    "tfvendas": ("venda_id", "produto_id", "cliente_id", "data", "zona_id", "fonte_id"),
    "tfreviews": ("produto_id", "cliente_id", "data", "zona_id", "feedback_id"),
    "dimclientehistorico": ("cliente_id", "data_inicio", "data_fim"),
}

# Tables whose rows a later run may replace or withdraw, with the key that tells which row is meant.
VERSIONED: dict[str, tuple[str, ...]] = {
    "dimcliente": ("cliente_id",),
    "dimclientehistorico": ("cliente_id", "data_inicio"),
}
#: Helper column of versioned tables: true where a run withdraws the row of that key.
WITHDRAWN = "withdrawn"

# Foreign keys: fact column -> (dimension, dimension column).
FOREIGN_KEYS: dict[str, dict[str, tuple[str, str]]] = {
    "tfvendas": {
        "produto_id": ("dimproduto", "produto_id"),
        "cliente_id": ("dimcliente", "cliente_id"),
        "data": ("dimcalendario", "data"),
        "zona_id": ("dimzona", "zona_id"),
    },
    "tfreviews": {
        "produto_id": ("dimproduto", "produto_id"),
        "cliente_id": ("dimcliente", "cliente_id"),
        "data": ("dimcalendario", "data"),
        "zona_id": ("dimzona", "zona_id"),
        "feedback_id": ("dimfeedback", "feedback_id"),
    },
    "dimclientehistorico": {"cliente_id": ("dimcliente", "cliente_id")},
}

QUARANTINE = _schema(
    ("source_key", S), ("reason", S), ("payload", S), ("rejected_at", T.TimestampType()), ("entity", S), ("run_id", S)
)
CLOSED = T.StructType(
    [T.StructField("entity", S), T.StructField("source_key", S), T.StructField("rejected_run", S), T.StructField("run_id", S)]
)
REPLACED = T.StructType(
    [
        T.StructField("fonte_id", I), T.StructField("first", D), T.StructField("last", D),
        T.StructField("replaced_run", S), T.StructField("run_id", S),
    ]
)
ERASED = T.StructType([T.StructField("cliente_id", L), T.StructField("run_id", S)])
DISTRICT_DAYS = T.StructType(
    [
        T.StructField("sk", L), T.StructField("dia", D), T.StructField("distrito", S),
        T.StructField("alterado_em", T.TimestampNTZType()), T.StructField("mudanca_id", L), T.StructField("run_id", S),
    ]
)
CUSTOMER_SKETCHES = T.StructType(
    [T.StructField("month", D), T.StructField("distrito", S), T.StructField("customers", T.BinaryType()), T.StructField("run_id", S)]
)
REGISTRY = T.StructType(
    [T.StructField("key_type", S), T.StructField("key_value", S), T.StructField("sk", L), T.StructField("run_id", S)]
)
CROSSWALK = T.StructType(
    [T.StructField("source", S), T.StructField("source_id", S), T.StructField("sk", L), T.StructField("run_id", S)]
)
AUDIT = T.StructType(
    [T.StructField("entity", S), T.StructField("measure", S), T.StructField("rows", L), T.StructField("run_id", S)]
)
RUNS = T.StructType(
    [T.StructField("run_id", S), T.StructField("cutoff", D), T.StructField("published_at", T.TimestampType())]
)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("r%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("run_id", S)])


class Warehouse:
    """Reader and writer of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -----------------------------------------------------------
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def published_runs(self) -> list[str]:
        runs = self._read(f"{self.root}/runs", RUNS)
        return [r["run_id"] for r in runs.select("run_id").distinct().collect()]

    def latest_run(self) -> str | None:
        runs = self._read(f"{self.root}/runs", RUNS)
        row = runs.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("run_id").first()
        return row["run_id"] if row else None

    def _published(self, df: DataFrame, runs: list[str] | None = None) -> DataFrame:
        runs = self.published_runs() if runs is None else runs
        return df.where(F.col("run_id").isin(runs)) if runs else df.where(F.lit(False))

    def read(self, table: str, runs: list[str] | None = None) -> DataFrame:
        """Published rows of a warehouse table (empty when the table is missing).

        Versioned tables keep, per key, the row of the latest published run.
        """
        path = f"{self.root}/tables/{table}"
        if table not in VERSIONED:
            runs = self.published_runs() if runs is None else runs
            df = self._published(self._read(path, _with_run(TABLES[table])), runs)
            return (self._without_replaced(df, runs) if table == "tfvendas" else df).drop("run_id")
        schema = T.StructType([*TABLES[table].fields, T.StructField(WITHDRAWN, T.BooleanType())])
        df = self._published(self._read(path, _with_run(schema)), runs)
        order = self._read(f"{self.root}/runs", RUNS).select("run_id", "published_at")
        keys = list(VERSIONED[table])
        rest = [c for c in schema.fieldNames() if c not in keys]
        # Unpublished runs have no marker, so they sort first and never win.
        dated = df.join(F.broadcast(order), "run_id", "left")
        latest = dated.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("published_at", "run_id")).alias("_row"))
        kept = latest.where(~F.coalesce(F.col(f"_row.{WITHDRAWN}"), F.lit(False)))
        return kept.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in TABLES[table].fieldNames()])

    def _without_replaced(self, sales: DataFrame, runs: list[str]) -> DataFrame:
        """Hide sales of periods that a later run loaded anew: a filter, so reads need no shuffle."""
        periods = self._published(self._read(f"{self.root}/replaced", REPLACED), runs)
        for p in periods.groupBy("fonte_id", "first", "last").agg(F.collect_set("replaced_run").alias("runs")).collect():
            in_period = (F.col("fonte_id") == p["fonte_id"]) & F.col("data").between(F.lit(p["first"]), F.lit(p["last"]))
            sales = sales.where(~(F.col("run_id").isin(p["runs"]) & in_period))
        return sales

    def read_erased(self) -> DataFrame:
        """Keys of the customers whose personal data was erased and must not come back."""
        return self._published(self._read(f"{self.root}/erased", ERASED)).select("cliente_id").distinct()

    def register_views(self) -> None:
        """Make every table queryable by its name in this session's SQL.

        The views show the runs published so far; register again after a load.
        """
        runs = self.published_runs()
        for table in TABLES:
            self.read(table, runs).createOrReplaceTempView(table)

    def read_quarantine(self, runs: list[str] | None = None) -> DataFrame:
        """Open rejects: those that no later run has loaded or judged anew."""
        runs = self.published_runs() if runs is None else runs
        closed = self._published(self._read(f"{self.root}/closed", CLOSED), runs)
        closed = closed.select("entity", "source_key", F.col("rejected_run").alias("run_id"))
        rejects = self._published(self._read(f"{self.root}/quarantine", QUARANTINE), runs)
        return rejects.join(closed, ["entity", "source_key", "run_id"], "left_anti").select(*QUARANTINE.fieldNames())

    def read_district_days(self) -> DataFrame:
        """Each customer's district on the days for which a change message came."""
        return self._published(self._read(f"{self.root}/district_days", DISTRICT_DAYS)).drop("run_id")

    def read_customer_sketches(self) -> DataFrame:
        """Summaries of the sales of every published run that was summarised."""
        return self._published(self._read(f"{self.root}/customer_sketches", CUSTOMER_SKETCHES)).drop("run_id")

    def _latest_snapshot(self, path: str, schema: T.StructType) -> DataFrame:
        """Rows of the newest published run that wrote a snapshot at ``path``."""
        df = self._read(path, schema)
        runs = self._read(f"{self.root}/runs", RUNS)
        with_snap = df.select("run_id").distinct().join(runs, "run_id")
        row = with_snap.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("run_id").first()
        return (df.where(F.col("run_id") == row["run_id"]) if row else df.where(F.lit(False))).drop("run_id")

    def read_registry(self) -> DataFrame:
        """The registry snapshot of the latest published run that saved one (empty if none)."""
        return self._latest_snapshot(f"{self.root}/registry", REGISTRY)

    def read_crosswalk(self) -> DataFrame:
        """The crosswalk snapshot of the latest published run that saved one (empty if none)."""
        return self._latest_snapshot(f"{self.root}/crosswalk", CROSSWALK)

    def read_audit(self, run_id: str) -> DataFrame:
        return self._read(f"{self.root}/audit", AUDIT).where(F.col("run_id") == run_id).drop("run_id")

    # -- writing -----------------------------------------------------------
    def create(self) -> None:
        """Create every warehouse table that does not exist yet, as an empty dataset that can be read."""
        for name, schema in TABLES.items():
            path = f"{self.root}/tables/{name}"
            try:
                self.spark.read.parquet(path)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/run_id=none")

    def append(self, table: str, df: DataFrame, run_id: str) -> None:
        """Append rows to a table under the run's partition (an empty frame writes nothing visible).

        Rows of a versioned table replace the stored row of their key, or remove it where a
        column ``withdrawn`` says so.
        """
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[table].fields]
        if table in VERSIONED:
            cols.append(F.col(WITHDRAWN) if WITHDRAWN in df.columns else F.lit(False).alias(WITHDRAWN))
        out = df.select(*cols).withColumn("run_id", F.lit(run_id))
        out.write.mode("append").partitionBy("run_id").parquet(f"{self.root}/tables/{table}")

    def quarantine(self, rejects: DataFrame, run_id: str, at: dt.datetime) -> None:
        """Append rejects ``(entity, source_key, reason, payload)``, partitioned by entity and run."""
        out = rejects.select(
            "source_key", "reason", "payload", F.lit(at).alias("rejected_at"), "entity", F.lit(run_id).alias("run_id")
        )
        out.write.mode("append").partitionBy("entity", "run_id").parquet(f"{self.root}/quarantine")

    def close_rejects(self, rejects: DataFrame, run_id: str) -> None:
        """Take rejects ``(entity, source_key, run_id)`` out of the open quarantine."""
        out = rejects.select("entity", "source_key", F.col("run_id").alias("rejected_run"), F.lit(run_id).alias("run_id"))
        out.write.mode("append").partitionBy("run_id").parquet(f"{self.root}/closed")

    def replace_sales(self, source: int, first: dt.date, last: dt.date, run_id: str) -> None:
        """Let this run's sales of a source take the place of all published ones from ``first`` to ``last``."""
        rows = [(source, first, last, old, run_id) for old in self.published_runs()]
        self.spark.createDataFrame(rows, REPLACED).write.mode("append").partitionBy("run_id").parquet(f"{self.root}/replaced")

    def save_erased(self, keys: DataFrame, run_id: str) -> None:
        keys.select("cliente_id", F.lit(run_id).alias("run_id")).write.mode("append").partitionBy("run_id").parquet(f"{self.root}/erased")

    def save_district_days(self, days: DataFrame, run_id: str) -> None:
        out = days.select(*DISTRICT_DAYS.fieldNames()[:-1]).withColumn("run_id", F.lit(run_id))
        out.write.mode("append").partitionBy("run_id").parquet(f"{self.root}/district_days")

    def save_customer_sketches(self, sketches: DataFrame, run_id: str) -> None:
        out = sketches.select("month", "distrito", "customers").withColumn("run_id", F.lit(run_id))
        out.write.mode("append").partitionBy("run_id").parquet(f"{self.root}/customer_sketches")

    def save_identity(self, registry: DataFrame, high_water: int, crosswalk: DataFrame, run_id: str) -> None:
        """One registry snapshot (with its high-water row) and one crosswalk snapshot per run."""
        hw = self.spark.createDataFrame([("high_water", None, int(high_water))], "key_type string, key_value string, sk long")
        snap = registry.select("key_type", "key_value", "sk").unionByName(hw).withColumn("run_id", F.lit(run_id))
        snap.write.mode("append").partitionBy("run_id").parquet(f"{self.root}/registry")
        xw = crosswalk.select("source", "source_id", "sk").withColumn("run_id", F.lit(run_id))
        xw.write.mode("append").partitionBy("run_id").parquet(f"{self.root}/crosswalk")

    def save_audit(self, rows: list[tuple[str, str, int]], run_id: str) -> None:
        df = self.spark.createDataFrame(rows, "entity string, measure string, rows long").withColumn("run_id", F.lit(run_id))
        df.write.mode("append").partitionBy("run_id").parquet(f"{self.root}/audit")

    def publish(self, run_id: str, cutoff: dt.date) -> None:
        """Make the run visible to readers; called once every table is written."""
        marker = self.spark.createDataFrame(
            [(run_id, cutoff, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], RUNS
        )
        marker.write.mode("append").parquet(f"{self.root}/runs")


def split_registry(snapshot: DataFrame) -> tuple[DataFrame, int]:
    """(key rows, high-water) of a registry snapshot."""
    keys = snapshot.where(F.col("key_type") != "high_water")
    hw = snapshot.where(F.col("key_type") == "high_water").agg(F.max("sk")).first()[0]
    return keys, int(hw or 0)
