"""Identity passes against a plain sequential model of the same rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from armazem.operators.identity import (
    identity_clusters,
    resolve_online_identity,
    resolve_store_identity,
)

SCHEMA = "_ord long, nif_key long, email_key string"


def sequential_online(rows, reg_nif=None, reg_email=None, hw=0):
    reg_nif, reg_email = dict(reg_nif or {}), dict(reg_email or {})
    out = {}
    for o, n, e in sorted(rows):
        if n is not None and n in reg_nif:
            sk = reg_nif[n]
        elif e is not None and e in reg_email:
            sk = reg_email[e]
        else:
            hw += 1
            sk = hw
        if n is not None:
            reg_nif[n] = sk
        if e is not None:
            reg_email[e] = sk
        out[o] = sk
    return out, reg_nif, reg_email, hw


def sequential_store(rows, reg_nif=None, reg_email=None, hw=0):
    reg_nif, reg_email = dict(reg_nif or {}), dict(reg_email or {})
    out = {}
    for o, n, e in sorted(rows):
        if n is not None and n in reg_nif:
            sk = reg_nif[n]
        elif e is not None and e in reg_email:
            sk = reg_email[e]
        else:
            hw += 1
            sk = hw
            if n is not None:
                reg_nif[n] = sk
            if e is not None:
                reg_email[e] = sk
        out[o] = sk
    return out, reg_nif, reg_email, hw


EXAMPLE = [(1, 1, "a"), (2, 2, "b"), (3, 1, "b"), (4, None, "b"), (5, 3, "a"), (6, 3, None), (7, None, None), (8, None, None)]


def _keys(res):
    return {r["_ord"]: r["sk"] for r in res.keys.collect()}


def test_online_example(spark):
    res = resolve_online_identity(spark.createDataFrame(EXAMPLE, SCHEMA))
    assert _keys(res) == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1, 7: 3, 8: 4}
    assert res.high_water == 4
    reg = {(r["key_type"], r["key_value"]): r["sk"] for r in res.registry.collect()}
    assert reg == {("nif", "1"): 1, ("nif", "2"): 2, ("nif", "3"): 1, ("email", "a"): 1, ("email", "b"): 1}


def test_store_example(spark):
    res = resolve_store_identity(spark.createDataFrame(EXAMPLE, SCHEMA))
    assert _keys(res) == {1: 1, 2: 2, 3: 1, 4: 2, 5: 1, 6: 3, 7: 4, 8: 5}
    assert res.high_water == 5


def _random_rows(rng, n, keys):
    rows = []
    for o in rng.sample(range(1, 10 * n), n):
        nif = rng.choice([None, None] + list(range(1, keys)))
        email = rng.choice([None] + [f"e{i}" for i in range(keys)])
        rows.append((o, nif, email))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_against_sequential(spark, seed):
    rng = random.Random(seed)
    rows = _random_rows(rng, 300, 40)
    pre_nif = {k: 100 + k for k in rng.sample(range(1, 40), 5)}
    pre_email = {f"e{k}": 200 + k for k in rng.sample(range(40), 5)}
    reg = [("nif", str(k), v) for k, v in pre_nif.items()] + [("email", k, v) for k, v in pre_email.items()]
    registry = spark.createDataFrame(reg, "key_type string, key_value string, sk long")
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)

    want, w_nif, w_email, w_hw = sequential_online(rows, pre_nif, pre_email, 300)
    got = resolve_online_identity(df, registry, 300)
    assert _keys(got) == want
    assert got.high_water == w_hw
    reg_got = {(r["key_type"], r["key_value"]): r["sk"] for r in got.registry.collect()}
    assert reg_got == {**{("nif", str(k)): v for k, v in w_nif.items()}, **{("email", k): v for k, v in w_email.items()}}

    want_s, s_nif, s_email, s_hw = sequential_store(rows, pre_nif, pre_email, 300)
    got_s = resolve_store_identity(df, registry, 300)
    assert _keys(got_s) == want_s
    assert got_s.high_water == s_hw


def test_clusters_are_transitive(spark):
    members = spark.createDataFrame(
        [("o:1", 1, "a"), ("o:2", 2, "a"), ("o:3", 2, "b"), ("o:4", None, "c"), ("l:9", 5, "b"), ("o:5", None, None)],
        "member string, nif_key long, email_key string",
    )
    got = {r["member"]: (r["cluster"], r["size"]) for r in identity_clusters(members).collect()}
    assert got["o:1"] == ("l:9", 4) and got["o:3"] == ("l:9", 4)
    assert got["o:4"] == ("o:4", 1) and got["o:5"] == ("o:5", 1)


def test_clusters_match_union_find(spark):
    rng = random.Random(7)
    rows = [(f"m{i:03d}", rng.choice([None, rng.randint(1, 60)]), rng.choice([None, f"e{rng.randint(1, 60)}"])) for i in range(200)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for m, n, e in rows:
        for k in (f"n{n}" if n else None, f"e{e}" if e else None):
            if k:
                parent[find(m)] = find(k)
    groups = {}
    for m, _, _ in rows:
        groups.setdefault(find(m), []).append(m)
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    members = spark.createDataFrame(rows, "member string, nif_key long, email_key string")
    got = {r["member"]: (r["cluster"], r["size"]) for r in identity_clusters(members).collect()}
    assert got == want
