"""Jobs against plain-Python versions of the same rules over whole test tables."""

from __future__ import annotations

import ast
import csv
import itertools
import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from armazem import jobs
from armazem.sources.store_csv import NULL_TOKENS, STORE_COLUMNS, normalize_name


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def python_store_rows(folder):
    lines = {}
    for r in _rows(folder, "vendas_loja"):
        lines[(r["ficheiro"], r["linha"])] = r["texto"]
    heads = {f: t for (f, l), t in lines.items() if l == 1}
    out = {}
    for (f, l), t in lines.items():
        if l == 1 or f not in heads:
            continue
        sep = ";" if ";" in heads[f] else ","
        names = [normalize_name(h) for h in next(csv.reader([heads[f]], delimiter=sep))]
        cells = next(csv.reader([t], delimiter=sep))
        row = {}
        for name in STORE_COLUMNS:
            v = cells[names.index(name)] if name in names and names.index(name) < len(cells) else None
            row[name] = None if v is None or v == "" or v in NULL_TOKENS else v
        out[(f, l)] = row
    return out


def test_read_store_csv(spark, folder):
    want = python_store_rows(folder)
    got = {(r["ficheiro"], r["linha"]): {c: r[c] for c in STORE_COLUMNS} for r in jobs.read_store_csv(spark, folder).collect()}
    assert got == want


def python_list(cell):
    if cell is None:
        return []
    try:
        v = ast.literal_eval(cell)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return []
    if not isinstance(v, (list, tuple)):
        return []
    out = []
    for e in v:
        if e is None:
            out.append(None)
        elif isinstance(e, bool) or not isinstance(e, (str, int, float)):
            return []
        else:
            out.append(e if isinstance(e, str) else repr(e))
    return out


def test_parse_list_cells(spark, folder):
    store = python_store_rows(folder)
    cols = ["produtos_id", "produtos_nome", "marca", "produto_categoria", "produto_subcategoria", "produtos_preco"]
    got = {(r["ficheiro"], r["linha"]): [r[c] for c in cols] for r in jobs.parse_list_cells(spark, folder).collect()}
    want = {k: [python_list(v[c]) for c in cols] for k, v in store.items()}
    assert got == want


# Sentiment model: the same rules written as a sequential loop.
def python_clean(text):
    low = (text or "").lower()
    no_digits = "".join(ch for ch in low if unicodedata.category(ch) != "Nd")
    return "".join(ch for ch in no_digits if ch.isalpha() or unicodedata.category(ch)[0] == "N" or ch == "_" or ch.isspace())


def python_score(text, lex):
    toks = python_clean(text).split()
    weights = []
    for i, t in enumerate(toks):
        pol = lex.get(t, {}).get("polarity")
        if pol is None:
            continue
        w = pol
        intens = lex.get(toks[i - 1], {}).get("intensity") if i >= 1 else None
        if intens is not None:
            w *= intens
        j = i - 2 if intens is not None else i - 1
        if j >= 0 and lex.get(toks[j], {}).get("is_negator"):
            w *= Decimal("-0.5")
        weights.append(w)
    if not weights:
        return Decimal(0)
    s = sum(weights) / len(weights)
    return max(Decimal(-1), min(Decimal(1), s))


def test_sentiment_polarity(spark, folder):
    lex = {r["word"]: r for r in _rows(folder, "lexico")}
    want = {r["_id"]: python_score(r["review"], lex).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for r in _rows(folder, "reviews")}
    got = {r["_id"]: r["polaridade"] for r in jobs.sentiment_polarity(spark, folder).collect()}
    assert got == want


def test_near_duplicates_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sets = {}
    for r in _rows(folder, "reviews"):
        w = set(python_clean(r["review"]).split())
        if len(w) >= 5:
            sets[r["_id"]] = w
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            exact[(a, b)] = j
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in jobs.near_duplicate_reviews(spark, folder).collect()}
    assert set(got) <= set(exact)
    assert all(abs(got[k] - exact[k]) < 1e-12 for k in got)
    assert len(got) >= 0.95 * len(exact)
