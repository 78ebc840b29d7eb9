"""Importance resampling, spelling variants and toxicity, on small texts made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from armazem.llm import importance
from armazem.llm.importance import resample_to_target
from armazem.llm.spelling import group_spellings
from armazem.llm.toxicity import fit_toxicity, score_toxicity

#: Columns that clash with names used inside the operators.
SCHEMA = "doc_id long, text string, id long, word string, n long, rank string, score string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 8))) for _ in range(300)]
    made = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(120)]
    odd = [None, "", " \n\t", "x" * 5000, "A-b_C\x00d,,e 漢字 🎉", "É Straße ß9 10"]
    return made + odd + made[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, "w", 3, "r", "s") for i, t in enumerate(texts)], SCHEMA)


def _expected_draw(texts, target, percent=5, buckets=10_000):
    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        return len(w), [zlib.crc32(" ".join(w[i : i + k]).encode()) % buckets for k in (1, 2, 3) for i in range(len(w) - k + 1)]

    of_docs = [features(t) for t in texts]
    s = collections.Counter(b for _, found in of_docs for b in found)
    t = collections.Counter(b for text in target for b in features(text)[1])
    size_s, size_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * size_s / ((s[b] + 1) * size_t)))
    rows = {}
    for i, (n, found) in enumerate(of_docs):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = (n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    rank = {i: k + 1 for k, i in enumerate(able[: percent * len(able) // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("block", [importance.BLOCK, 40])
def test_draw_matches_brute_force(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK", block)
    splitter = importance.pre_tokenizers.Split(importance.Regex(importance.SEPARATORS), "removed")
    for text in texts:
        n, hashes = importance._features(_lower(text), splitter)
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        assert n == len(w)
        assert sorted(hashes) == sorted(zlib.crc32(" ".join(w[i : i + k]).encode()) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    target = [texts[3], None, texts[7] + " more", ""]
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, id int")
    got = {r["doc_id"]: (r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in resample_to_target(docs, wanted).collect()}
    assert got == _expected_draw(texts, target)


def test_draw_from_odd_tables(spark, docs):
    target = spark.createDataFrame([("some words",)], "text string")
    assert resample_to_target(docs.limit(0), target).count() == 0
    assert resample_to_target(docs, target.limit(0), percent=100).where("rank is not null and n_words < 20").count() == 0
    nameless = spark.createDataFrame([(None, "word " * 30), (4, "word " * 30), (4, "word " * 30)], "doc_id long, text string")
    got = resample_to_target(nameless, target, percent=100).collect()
    assert sorted((r["doc_id"] is None, r["score"] is None, r["rank"] or 0) for r in got) == [(False, False, 1), (False, False, 2), (True, True, 0)]


def test_spellings_match_brute_force(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdéû", k=pick.randint(5, 11))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa"]
    count = collections.Counter()
    for word in words:
        count[word] += pick.choice([5, 30, 900])
        for _ in range(4):
            at, kind = pick.randrange(len(word)), pick.randrange(3)
            count[word[:at] + ("", "x", "x" + word[at])[kind] + word[at + 1 :]] += pick.choice([1, 5, 6, 150])
    rows = [(7, f"{w.upper() if w.isascii() else w}-9 " * n, "w") for w, n in count.items()] + [(None, None, None), (1, "", None)]
    count = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}

    def one_edit(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))

    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    best = {w: min(v, key=lambda x: (-count[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if count[v] >= 5 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    docs = spark.createDataFrame(rows, "id long, text string, word string")
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in group_spellings(docs).collect()}
    assert got == {w: (n, len(near[w]), form.get(w), count.get(form.get(w)), root(w)) for w, n in count.items()}
    assert any(root(w) != form[w] for w in form)
    assert group_spellings(docs.limit(0)).count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark):
    pick = random.Random(9)
    # Insults and prose are made up for the test.
    prose = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(300)]
    insults = ["grobnik", "Tölpelei", "snarfer"]
    rows, place = [], {}
    for i in range(400):
        lines = [" ".join(pick.choices(prose, k=8)) + "." for _ in range(6)]
        if i % 5 == 0:
            place[i] = pick.randrange(6)
            lines[place[i]] = f"You {pick.choice(insults)}{pick.choice(['', 's', 'en'])}, {lines[place[i]]}"
        rows.append((i, pick.choice([" ", "\n"]).join(lines), int(i % 5 == 0), "s"))
    rows += [(900, None, 0, None), (901, "", 1, None), (902, " ?!\n", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    known = docs.where("doc_id % 4 != 0 or doc_id % 8 = 0")
    got = {r["doc_id"]: r for r in score_toxicity(docs, fit_toxicity(docs, known)).collect()}
    assert len(got) == len(rows)
    for i in range(400):
        assert (got[i]["score"] >= 0.3) == (i in place)
        if i in place:
            assert [s["sentence"] for s in got[i]["offending"]] == [place[i]]
            assert got[i]["offending"][0]["text"].startswith("You ")
    assert all(got[i]["score"] == 0 and not got[i]["offending"] for i in (900, 901, 902))


def test_toxicity_without_labels_or_rows(spark, docs):
    model = fit_toxicity(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).where("score >= 0.3").count() == 0
    assert score_toxicity(docs.limit(0), model).count() == 0
