"""Customer identity resolution: surrogate keys from tax numbers and e-mails.

The keys are defined by a sequential pass over rows in a given order, with a
registry mapping each NIF and e-mail to a surrogate key (SK). These operators
compute exactly the same keys with distributed joins, aggregates and
windows, never routing one key's rows through a single task:

* :func:`resolve_online_identity` - a NIF keeps its first SK, an e-mail
  points at the SK of its latest row, and every row matches NIF first, then
  e-mail, else takes a new SK. Each row gets one parent (an earlier row or a
  stored key), and pointer jumping resolves the parent forest in
  O(log depth) rounds.
* :func:`resolve_store_identity` - only rows that create a customer register
  keys, a greedy matching solved in rounds of "earliest undecided row per
  key becomes a creator".
* :func:`resolve_by_email` - lookup only, for reviews.
* :func:`identity_clusters` - transitive person clusters (connected
  components), with the large-star / small-star rounds of Kiveris et al.,
  "Connected Components in MapReduce and Beyond" (SoCC 2014).

Registries are DataFrames ``(key_type, key_value, sk)`` with ``key_type`` in
{'nif', 'email'}; the high-water SK travels as a Python int.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.operators.keys import number_rows
from armazem.session import save_rows

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("key_type", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("sk", T.LongType()),
    ]
)

# Rows per (key, bucket) group when finding a row's predecessor within a key.
_BUCKET = 4096
# Key nodes of the cluster graph are prefixed with U+FFFF so that they sort
# after every member id and a component's smallest node is always a member.
_KEY_NODE = "\uffff"


@dataclass
class Resolution:
    """Result of an identity pass."""

    keys: DataFrame  # _ord and sk for every input row
    registry: DataFrame  # key_type, key_value, sk after the pass
    high_water: int  # largest SK handed out so far


def empty_registry(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REGISTRY_SCHEMA)


def _stored(registry: DataFrame | None, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    reg = registry if registry is not None else empty_registry(spark)
    nif = reg.where(F.col("key_type") == "nif").select(
        F.col("key_value").cast("bigint").alias("nif_key"), F.col("sk").alias("s_nif")
    )
    email = reg.where(F.col("key_type") == "email").select(
        F.col("key_value").alias("email_key"), F.col("sk").alias("s_email")
    )
    return nif, email


def previous_in_group(df: DataFrame, key: str, order: str, out: str) -> DataFrame:
    """For each row, the largest ``order`` below its own among rows with the same ``key``.

    ``order`` must be a unique integer. Rows are windowed per (key, bucket of
    order) so a hot key spreads over many tasks; the first row of a bucket
    takes the maximum of the key's previous non-empty bucket.
    """
    b = df.select(key, order).withColumn("_bucket", F.floor(F.col(order) / _BUCKET))
    within = Window.partitionBy(key, "_bucket").orderBy(order)
    b = b.withColumn("_prev_in", F.lag(order).over(within))
    buckets = b.groupBy(key, "_bucket").agg(F.max(order).alias("_bmax"))
    across = Window.partitionBy(key).orderBy("_bucket")
    buckets = buckets.select(key, "_bucket", F.lag("_bmax").over(across).alias("_prev_bucket"))
    return b.join(buckets, [key, "_bucket"], "left").select(
        order, F.coalesce("_prev_in", "_prev_bucket").alias(out)
    )


def _registry_rows(nif: DataFrame, email: DataFrame) -> DataFrame:
    return nif.select(
        F.lit("nif").alias("key_type"), F.col("nif_key").cast("string").alias("key_value"), "sk"
    ).unionByName(email.select(F.lit("email").alias("key_type"), F.col("email_key").alias("key_value"), "sk"))


def resolve_online_identity(rows: DataFrame, registry: DataFrame | None = None, high_water: int = 0) -> Resolution:
    """SKs for ordered rows ``(_ord bigint unique, nif_key bigint > 0 or null, email_key)``.

    A row takes the SK registered for its NIF, else for its e-mail, else a new
    one; then both its keys point at that SK (a NIF never moves, an e-mail
    follows its latest row). Existing SKs are never merged.
    """
    spark = rows.sparkSession
    base = rows.select("_ord", "nif_key", "email_key")
    s_nif, s_email = _stored(registry, spark)
    first_nif = base.where(F.col("nif_key").isNotNull()).groupBy("nif_key").agg(F.min("_ord").alias("_first_nif"))
    prev_email = previous_in_group(base.where(F.col("email_key").isNotNull()), "email_key", "_ord", "_prev_email")
    j = (
        base.join(s_nif, "nif_key", "left")
        .join(s_email, "email_key", "left")
        .join(first_nif, "nif_key", "left")
        .join(prev_email, "_ord", "left")
    )
    nif_parent = F.col("s_nif").isNull() & (F.col("_first_nif") < F.col("_ord"))
    email_parent = F.col("s_nif").isNull() & ~F.coalesce(nif_parent, F.lit(False)) & F.col("_prev_email").isNotNull()
    parent = F.when(F.coalesce(nif_parent, F.lit(False)), F.col("_first_nif")).when(email_parent, F.col("_prev_email"))
    root_sk = F.when(F.col("s_nif").isNotNull(), F.col("s_nif")).when(parent.isNull(), F.col("s_email"))
    state = j.select("_ord", parent.alias("_parent"), root_sk.alias("_root_sk"))
    state = state.withColumn(
        "_root_new", F.when(F.col("_parent").isNull() & F.col("_root_sk").isNull(), F.col("_ord"))
    )
    state = save_rows(state.repartition("_ord"))

    # Pointer jumping: each round, a row still pointing at a parent takes the
    # parent's root if it has one, else the parent's parent.
    while True:
        pending = state.where(F.col("_parent").isNotNull())
        if pending.isEmpty():
            break
        target = state.select(
            F.col("_ord").alias("_t"), F.col("_parent").alias("_tp"),
            F.col("_root_sk").alias("_tsk"), F.col("_root_new").alias("_tnew"),
        )
        moved = pending.select("_ord", "_parent").join(target, F.col("_parent") == F.col("_t")).select(
            "_ord", F.col("_tp").alias("_np"), F.col("_tsk").alias("_nsk"), F.col("_tnew").alias("_nnew")
        )
        state = save_rows(
            state.join(moved, "_ord", "left").select(
                "_ord",
                F.when(F.col("_np").isNotNull() | F.col("_nsk").isNotNull() | F.col("_nnew").isNotNull(), F.col("_np"))
                .otherwise(F.col("_parent")).alias("_parent"),
                F.coalesce("_root_sk", "_nsk").alias("_root_sk"),
                F.coalesce("_root_new", "_nnew").alias("_root_new"),
            )
        )

    roots = number_rows(state.where(F.col("_root_new") == F.col("_ord")).select("_ord"), ["_ord"], "_new_sk", high_water)
    new_count = roots.count()
    keys = state.join(roots.select(F.col("_ord").alias("_root_new"), "_new_sk"), "_root_new", "left").select(
        "_ord", F.coalesce("_root_sk", "_new_sk").alias("sk")
    )
    keys = save_rows(keys)

    with_keys = base.join(keys, "_ord")
    nif_entries = with_keys.where(F.col("nif_key").isNotNull()).groupBy("nif_key").agg(F.min("sk").alias("sk"))
    email_entries = (
        with_keys.where(F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(F.max_by("sk", "_ord").alias("sk"))
    )
    reg = registry if registry is not None else empty_registry(spark)
    # Batch e-mails override stored ones; batch NIFs equal stored ones when present.
    kept = reg.join(
        _registry_rows(nif_entries, email_entries).select("key_type", "key_value"), ["key_type", "key_value"], "left_anti"
    )
    new_registry = save_rows(kept.unionByName(_registry_rows(nif_entries, email_entries)))
    return Resolution(keys, new_registry, high_water + new_count)


def resolve_store_identity(rows: DataFrame, registry: DataFrame | None = None, high_water: int = 0) -> Resolution:
    """SKs for ordered rows ``(_ord orderable unique, nif_key, email_key)``; matches register nothing.

    A row takes the SK registered for its NIF, else for its e-mail; a row
    that matches neither creates a customer, takes the next SK and registers
    both of its keys, so later rows can match it.
    """
    spark = rows.sparkSession
    base = rows.select("_ord", "nif_key", "email_key")
    s_nif, s_email = _stored(registry, spark)
    j = save_rows(base.join(s_nif, "nif_key", "left").join(s_email, "email_key", "left"))
    undecided = save_rows(j.where(F.col("s_nif").isNull() & F.col("s_email").isNull()).select("_ord", "nif_key", "email_key"))

    creators: DataFrame | None = None
    while not undecided.isEmpty():
        first_nif = undecided.where(F.col("nif_key").isNotNull()).groupBy("nif_key").agg(F.min("_ord").alias("_mn"))
        first_email = undecided.where(F.col("email_key").isNotNull()).groupBy("email_key").agg(F.min("_ord").alias("_me"))
        c = undecided.join(first_nif, "nif_key", "left").join(first_email, "email_key", "left")
        found = save_rows(
            c.where(
                (F.col("nif_key").isNull() | (F.col("_mn") == F.col("_ord")))
                & (F.col("email_key").isNull() | (F.col("_me") == F.col("_ord")))
            ).select("_ord", "nif_key", "email_key")
        )
        rest = undecided.where(F.col("nif_key").isNotNull() | F.col("email_key").isNotNull())
        rest = rest.join(found.where(F.col("nif_key").isNotNull()).select("nif_key"), "nif_key", "left_anti")
        rest = rest.join(found.where(F.col("email_key").isNotNull()).select("email_key"), "email_key", "left_anti")
        creators = found if creators is None else save_rows(creators.unionByName(found))
        undecided = save_rows(rest)

    if creators is None:
        creators = base.where(F.lit(False))
    numbered = number_rows(creators, ["_ord"], "_csk", high_water)
    numbered = save_rows(numbered)
    new_count = numbered.count()
    c_nif = numbered.where(F.col("nif_key").isNotNull()).select("nif_key", F.col("_ord").alias("_cn_ord"), F.col("_csk").alias("_cn_sk"))
    c_email = numbered.where(F.col("email_key").isNotNull()).select("email_key", F.col("_ord").alias("_ce_ord"), F.col("_csk").alias("_ce_sk"))
    own = numbered.select("_ord", F.col("_csk").alias("_own"))
    keys = (
        j.join(c_nif, "nif_key", "left")
        .join(c_email, "email_key", "left")
        .join(own, "_ord", "left")
        .select(
            "_ord",
            F.coalesce(
                "_own",
                "s_nif",
                F.when(F.col("_cn_ord") < F.col("_ord"), F.col("_cn_sk")),
                "s_email",
                F.when(F.col("_ce_ord") < F.col("_ord"), F.col("_ce_sk")),
            ).alias("sk"),
        )
    )
    reg = registry if registry is not None else empty_registry(spark)
    added = _registry_rows(
        c_nif.select("nif_key", F.col("_cn_sk").alias("sk")), c_email.select("email_key", F.col("_ce_sk").alias("sk"))
    )
    return Resolution(keys, reg.unionByName(added), high_water + new_count)


def resolve_by_email(df: DataFrame, registry: DataFrame, email_col: str = "email_key", out: str = "cliente_id") -> DataFrame:
    """Add ``out``: the SK registered for the row's e-mail key, or null. Never creates keys."""
    emails = registry.where(F.col("key_type") == "email").select(
        F.col("key_value").alias(email_col), F.col("sk").alias(out)
    )
    return df.join(emails, email_col, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lower = both.where(F.col("v") <= F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selfs = m.select(F.col("u"), F.col("m").alias("v"))
    out = moved.unionByName(selfs)
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node (edges have u < v).

    That holds when no node is both a centre and a leaf and every leaf has a
    single centre; it is the fixed point of the star rounds.
    """
    two_centres = edges.groupBy("v").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    if not two_centres.isEmpty():
        return False
    return edges.select("u").join(edges.select(F.col("v").alias("u")), "u", "left_semi").isEmpty()


def connected_labels(edges: DataFrame) -> DataFrame:
    """Component label (smallest node) for every node of an undirected edge list ``(u, v)``.

    Node ids are strings compared in byte order. Alternates large-star and
    small-star until every component is a star; then every edge joins a node
    to its component's smallest node.
    """
    e = save_rows(edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(F.col("u") != F.col("v")).distinct())
    while not _is_stars(e):
        e = save_rows(_small_star(_large_star(e)).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    # After convergence each component is a star around its smallest node.
    return e.select(F.col("v").alias("node"), F.col("u").alias("label")).unionByName(
        e.select(F.col("u").alias("node"), F.col("u").alias("label"))
    ).groupBy("node").agg(F.min("label").alias("label"))


def identity_clusters(members: DataFrame) -> DataFrame:
    """Transitive clusters of members ``(member, nif_key, email_key)`` sharing any key.

    ``member`` is a unique text id. Returns member, cluster (the smallest
    member id of its cluster, byte order) and size. Members without keys are
    alone.
    """
    key_edges = (
        members.where(F.col("nif_key").isNotNull())
        .select(F.col("member").alias("u"), F.concat(F.lit(_KEY_NODE + "nif:"), F.col("nif_key").cast("string")).alias("v"))
        .unionByName(
            members.where(F.col("email_key").isNotNull()).select(
                F.col("member").alias("u"), F.concat(F.lit(_KEY_NODE + "email:"), F.col("email_key")).alias("v")
            )
        )
    )
    labels = connected_labels(key_edges)
    tagged = members.select("member").distinct().join(
        labels.withColumnRenamed("node", "member"), "member", "left"
    ).select("member", F.coalesce("label", "member").alias("cluster"))
    sizes = tagged.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return tagged.join(sizes, "cluster").select("member", "cluster", "size")
