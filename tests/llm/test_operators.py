"""Corpus operators against plain-Python versions, on small texts made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from armazem.llm.decontamination import find_benchmark_items
from armazem.llm.exact_duplicates import exact_duplicates
from armazem.llm.language import identify_language
from armazem.llm.licenses import scan_licenses
from armazem.llm.line_templates import _WITHOUT, drop_recurring_lines
from armazem.llm.near_duplicates import least_matches, near_duplicates
from armazem.llm.pieces import encode_pieces
from armazem.llm.learning import log_odds
from armazem.llm.quality import _read, fit_quality, judge_quality
from armazem.llm.repeated_passages import remove_repeated_passages
from armazem.llm.url_filter import filter_urls

SPACE = r"[\x20\x09-\x0D]+"
#: Columns that clash with names used inside the operators.
SCHEMA = "doc_id long, text string, id long, label string, source string, lang string"


def _words(text):
    return [w for w in re.split(SPACE, text or "") if w]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(400)]
    base = [" ".join(pick.choices(vocabulary, k=n)) for n in (1, 2, 14, 40, 90, 200)]
    near = []
    for _ in range(12):
        words = base[5].split()
        words[pick.randrange(200)] = "changed"
        near.append(" ".join(words))
    odd = [None, "", "  \n\t ", "x" * 50_000, "a a a a a a a a a a a a a a a a a a", base[3].upper(), base[3].replace(" ", "\n"), "é ▁ 漢字 🎉 \x00 end"]
    return base + near + odd + [base[4], base[4], "intro " + base[4] + " outro"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 7, None, f"s{i % 3}", None if i % 5 else "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, texts[3], None, None, None, None)], SCHEMA)


def test_exact_copies_match_brute_force(docs, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(SPACE, "", t or ""), []).append((-len(t or ""), i))
    got = {r["doc_id"]: (r["keep_id"], r["kept"], r["text_sha256"]) for r in exact_duplicates(docs).collect() if r["doc_id"] is not None}
    assert got == {
        i: (min(g)[1], min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g
    }


def test_repeated_passages_match_brute_force(docs, texts):
    first = {}
    for i, t in enumerate(texts):
        w = _words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = {}
    for i, t in enumerate(texts):
        w = _words(t)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        want[i] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()}
    assert got.pop(None) == (texts[3], 40, 0)
    assert got == want


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(texts)))
    for b, second in enumerate(sets):
        for a, one in enumerate(sets[:b]):
            if second and 100 * len(one & second) >= 80 * len(one | second):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(docs, shingle_words=2).collect() if r["doc_id"] is not None}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_pruning_keeps_pairs_at_the_threshold():
    for read, matches in least_matches(0.8, 1e-6):
        assert matches < 0.8 * read


def test_pieces_round_trip(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        got = {r["doc_id"]: r["decoded"] for r in encode_pieces(docs, file.read()).collect()}
    assert [got[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_benchmark_items_are_found_exact_and_edited(spark, docs, texts):
    items = spark.createDataFrame([(1, texts[4]), (2, None), (3, "too short"), (None, texts[5])], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_benchmark_items(docs, items).collect()}
    assert got == {(i, 1): 0 for i in (4, len(texts) - 3, len(texts) - 2, len(texts) - 1)}
    words = texts[4].split()
    words[10], words[40] = "other", "words"
    edited = spark.createDataFrame([(9, "before " + " ".join(words[:60] + words[61:]))], "doc_id long, text string")
    assert [r["edits"] for r in find_benchmark_items(edited, items).collect()] == [3]


def test_long_benchmark_items_are_found_without_their_opening(spark, texts):
    words = texts[5].split()
    replaced = [f"new{i}" for i in range(30)] + words[30:]
    docs = spark.createDataFrame([(1, "before " + " ".join(words[30:])), (2, " ".join(replaced)), (3, " ".join(words[40:]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, texts[5])], "item_id long, text string")
    assert {(r["doc_id"], r["edits"]) for r in find_benchmark_items(docs, items).collect()} == {(1, 30), (2, 30)}


def test_recurring_lines_go_and_copies_stay(spark):
    pick = random.Random(1)
    line = lambda: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(9))
    copy = "\n".join(line() for _ in range(4))
    own = [line() for _ in range(8)]
    rows = [(i, f"{own[i]}\nPage {i} of 99 in this book\n{line()}") for i in range(8)] + [(i, copy) for i in range(8, 16)] + [(16, None), (17, "")]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Page" not in got[i] and own[i] in got[i] for i in range(8))
    assert all(got[i] == copy for i in range(8, 16))
    assert got[16] is None and got[17] == ""


def test_whole_blocks_go_and_edited_copies_stay(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    line = lambda: " ".join(word() for _ in range(12))
    block = ["Sign up for our weekly letter", "Share", "All prices include the usual taxes"]
    copy = [line(), *block, line()]
    rows = [(i, [line(), *block, line()]) for i in range(8)] + [(i, copy) for i in range(8, 40)]
    page = [line() for _ in range(12)]
    for i in range(40, 60):
        edited = [text.split() for text in page]
        for text in pick.sample(edited, 3):
            text[pick.randrange(12)] = word()
        rows.append((i, [" ".join(text) for text in edited]))
    rows += [(i, [line(), "Share", line()]) for i in range(60, 70)]
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in rows], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split("\n") for r in drop_recurring_lines(docs).collect()}
    assert got == {i: [text[0], text[-1]] if i < 40 else text for i, text in rows}


def test_common_beginnings_and_numbered_lines(spark):
    pick = random.Random(8)
    line = lambda: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(9))
    places = ["Rome", "Paris", "Oslo", "Cairo", "Lima", "Quito"]
    # Columns that clash with names used inside the operator.
    schema = "doc_id long, text string, _id long, id string, dropped int, doc string"
    rows = [(i, f"{line()}\nShe went to {p}\n{line()}\nOffer {i} ends in {i + 3} days\n{line()}", 1, "x", 2, "y") for i, p in enumerate(places)]
    got = {r["doc_id"]: r for r in drop_recurring_lines(spark.createDataFrame(rows, schema)).collect()}
    for i, text, *rest in rows:
        kept = text.split("\n")
        assert got[i]["text"].split("\n") == kept[:3] + kept[4:]
        assert [got[i][c] for c in ("_id", "id", "dropped", "doc")] == rest


def test_line_removal_keeps_the_rest_in_order(spark):
    text = "a\n\nb\nc\n"
    for dropped in ([0], [1], [4], [0, 1, 2], [1, 3], [0, 1, 2, 3, 4], [0, 4]):
        row = spark.createDataFrame([(text, dropped)], "text string, dropped array<int>").select(F.expr(_WITHOUT)).first()
        assert row[0] == "\n".join(x for i, x in enumerate(text.split("\n")) if i not in dropped)


def test_licence_families(spark):
    rows = [
        (1, "Some prose about birds.\nReleased under the MIT License."),
        (2, "Licensed under the Apache License, Version 2.0."),
        (3, None),
        (4, "The committee met in spring and heard three reports."),
    ] + [(i, f"Paragraph {i} tells of rivers, hills and towns.") for i in range(5, 60)]
    got = {(r["doc_id"], r["paragraph"], r["family"]) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1, "mit"), (2, 0, "apache-2.0")}


def test_licences_do_not_depend_on_the_first_documents(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    rows = [(i, f"{notice} {i}") for i in range(2000)] + [(i, f"Paragraph {i} tells of rivers, hills and towns.") for i in range(2000, 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["family"] for r in scan_licenses(docs).collect()}
    # Licences of two and three clauses open with these words.
    assert got == {i: "bsd" for i in range(2000)}


def test_licence_families_that_differ_by_a_word(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
        "This library is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3.0",
        "Licensed under the BSD 2-Clause License": "bsd-2-clause",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.": "cc-by-sa",
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "Licensed under the Apache License, Version 1.1": "apache-1.1",
        'Licensed under the Apache License, Version 2.0 (the "License");': "apache-2.0",
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.": "gpl-3.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:": "mit",
        "This work is licensed under the Harbour Public License, version 7.": "unknown",
    }
    rows = [(i, f"Hills and rivers.\n\n{notice}\n\nMore about towns.") for i, notice in enumerate(notices)]
    rows += [(i, f"Paragraph {i} tells of rivers, hills and towns.") for i in range(100, 200)] + [(None, None), (None, ""), (None, "\n\n \n")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, family int")
    found = {r["doc_id"]: (r["paragraph"], r["family"]) for r in scan_licenses(docs).collect()}
    assert found == {i: (1, family) for i, family in enumerate(notices.values())}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_language_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    got = identify_language(docs, docs.where(~held_out)).join(docs.where(held_out), "doc_id")
    assert got.select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.85
    odd = spark.createDataFrame([(1, None), (2, "12 34"), (3, "")], "doc_id long, text string")
    assert {r["language"] for r in identify_language(odd, docs).collect()} == {"und"}


def test_url_rules_and_templates(spark):
    rules = [("allow", "com/"), ("block", "bad.com/x/"), ("block", "net/es/")]
    urls = ["http://A.bad.com/x/1", "http://bad.com/y", "http://notbad.com/x/1", None, "no scheme", "http://n.net/es/5?q=/fr/", "http://n.net/en/5", "http://q.com"]
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert got == [
        ("a.bad.com", "/x/1", "bad.com/x/", "block"), ("bad.com", "/y", "com/", "allow"), ("notbad.com", "/x/1", "com/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("n.net", "/es/5", "net/es/", "block"), ("n.net", "/en/5", None, "allow"), ("q.com", "", None, "allow"),
    ]


def test_blocked_sections_do_not_spread_on_large_hosts(spark):
    sections = ["".join(pair) for pair in itertools.product("abcdefgh", "uvwxyz")]
    blocked = [f"http://n.net/es/{i}" for i in range(9)]
    clean = [f"http://n.net/{section}/{i}" for i, section in enumerate([*sections, "en"])]
    pages = spark.createDataFrame(list(enumerate(blocked + clean)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in filter_urls(pages, [("block", "net/es/")]).collect()}
    assert got == {i: "block" if i < 9 else "allow" for i in range(len(blocked + clean))}


def test_quality_learns_and_keeps_every_row(spark, docs):
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(["clear", "useful", "prose", "about", "rivers"], k=12)), 1) for i in range(60)]
    rows += [(i, " ".join(pick.choices(["buy", "cheap", "pills", "now", "about"], k=12)), 0) for i in range(60, 120)]
    known = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = fit_quality(known, known)
    # Columns of the result's names are replaced.
    schema = "doc_id long, text string, source string, lang string, quality string, accepted string, id long"
    made = spark.createDataFrame([(1, "useful prose about rivers", "a", "en", "x", "y", 3), (2, "buy cheap pills now", "a", "en", None, None, 4)], schema)
    assert {r["doc_id"]: r["accepted"] for r in judge_quality(made, model).collect()} == {1: True, 2: False}
    assert judge_quality(docs, model).count() == docs.count()
    assert judge_quality(docs.limit(0), model).count() == 0
    unlabelled = fit_quality(known, known.where("good is null"))
    assert judge_quality(made, unlabelled).where("accepted").count() == 2


def test_a_single_document_is_not_judged_by_itself(spark):
    pick = random.Random(6)
    rows = [(i, " ".join(pick.choices(["buy", "now", "about"] if i % 2 else ["clear", "prose", "about"], k=9)), i % 2, f"s{i % 4}") for i in range(80)]
    known = spark.createDataFrame(rows, "doc_id long, text string, bad int, source string").selectExpr("*", "1 - bad as good", "'en' as lang")
    model = fit_quality(known, known)
    alone = spark.createDataFrame([(100, "now about prose", "own", "en"), (101, None, None, None)], "doc_id long, text string, source string, lang string")
    judged = judge_quality(known.select(*alone.columns).unionByName(alone), model)
    text_only = 1 / (1 + np.exp(log_odds(np.frombuffer(model, np.float32).astype(float), *_read(pa.array(["now about prose"])), 1)))
    assert judged.where("doc_id = 100").first()["quality"] == pytest.approx(text_only[0], abs=1e-6)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (exact_duplicates(none), remove_repeated_passages(none), near_duplicates(none), drop_recurring_lines(none), identify_language(none, none)):
        assert result.count() == 0
