"""Find licence notices: a trained paragraph classifier, confirmed against templates.

A paragraph ends at a blank line or after a finished line; wrapped lines belong together.
A logistic regression over hashed words and word pairs gives each paragraph a probability
per licence family and for ``none``. It learns from the names and notices below, also in
cut form, and from a bounded sample of ordinary paragraphs. The confidence that a licence
needs is calibrated over the whole table: no more than one in ``1 / FALSE_ALARMS`` ordinary
paragraphs that training did not see reaches it.
The most probable family whose template the paragraph holds is named. Names must match in
every word and number, since families differ by a single one; of a notice without a name,
most words suffice. A paragraph that reads like a licence but holds no template is ``unknown``.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.session import cut_lineage


def _gnu(kind: str, short: str, version: str) -> list[str]:
    name = f"GNU {kind}General Public License"
    published = f"{name} as published by the Free Software Foundation"
    return [f"{name} {version}", f"{short} {version}", f"{short}v{version}", f"{published} {version}", f"{published} either {version}"]


def _creative_commons(short: str, long: str) -> list[str]:
    versions = ("4.0", "3.0", "2.5", "2.0")
    return [f"{name} {v}" for v in versions for name in (f"CC {short}", f"Creative Commons {long}")] + [f"Creative Commons {long} License"]


#: Names of licence families. "version", "v" and a final ".0" do not count.
NAMES = {
    "apache-2.0": ["Apache License 2.0", "Apache Software License 2.0", "Apache 2.0"],
    "apache-1.1": ["Apache License 1.1", "Apache Software License 1.1", "Apache 1.1"],
    "mit": ["MIT License", "MIT Licence", "License MIT", "License Identifier MIT"],
    "gpl-2.0": _gnu("", "GPL", "2"),
    "gpl-3.0": _gnu("", "GPL", "3"),
    "lgpl-2.1": _gnu("Lesser ", "LGPL", "2.1"),
    "lgpl-3.0": _gnu("Lesser ", "LGPL", "3"),
    "agpl-3.0": _gnu("Affero ", "AGPL", "3"),
    "bsd-2-clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "bsd-3-clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License"],
    "mpl-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "epl-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "isc": ["ISC License"],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "cc-by": _creative_commons("BY", "Attribution"),
    "cc-by-sa": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-sa": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "all-rights-reserved": ["All rights reserved"],
}
#: Notices that do not name their licence. BSD licences of two and three clauses open alike: ``bsd``.
NOTICES = {
    "apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    "all-rights-reserved": "No part of this publication may be reproduced without permission",
}
#: How notices introduce a name.
FRAMES = ("{}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "it under the terms of the {} of the License or any later version")
NONE, UNKNOWN = "none", "unknown"
FAMILIES = list(dict.fromkeys([*NAMES, *NOTICES]))
FEATURES = 1 << 14
#: Bound of the documents whose ordinary paragraphs training reads.
SAMPLE_DOCUMENTS = 2_000
FALSE_ALARMS = 0.001
#: A paragraph that holds this share of a notice's words is not ordinary.
ORDINARY = 0.5
#: Copies of each example, so that families weigh about as much as ordinary text.
COPIES = 10
#: Line breaks that end a paragraph: blank lines, and breaks after a finished or short line
#: unless the next one goes on in lower case. Comment marks may open a line.
PARAGRAPH_END = r"\n(?:[ \t\r]*\n|(?:(?<=[.!?:;][ \t\r]{0,2}\n)|(?<![^\n]{40}\n))(?![ \t#*/;-]{0,9}[\p{Ll}\p{N}(]))"
LICENCE_WORDS = r"licen[cs]e|copyright|rights reserved|permission|creative commons|\b(cc|gpl|bsd|mpl)\b"
SILENT = ("version", "v", "0")


def _words(text: Column) -> Column:
    """Words and numbers in lower case; 2.0 is 2, and hyphens part words."""
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\p{N}+(?:\.[1-9]\p{N}*)?"), F.lit(0)), lambda w: ~w.isin(*SILENT))


def _template(text: str) -> list[str]:
    """``_words`` of a template."""
    return [w for w in re.findall(r"[a-z]+|[0-9]+(?:\.[1-9][0-9]*)?", text.lower()) if w not in SILENT]


def _grams(df: DataFrame) -> DataFrame:
    """Replace the column ``words`` by ``grams``, its words and pairs of neighbours."""
    pairs = lambda words: F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    # A lambda variable holds the words, so that a filter on the score splits each paragraph once.
    return df.withColumn("grams", F.transform(F.array("words"), lambda words: F.concat(words, pairs(words)))[0]).drop("words")


def _examples(df: DataFrame) -> DataFrame:
    """Training rows of the families: family, words."""
    rows = [(family, _template(frame.format(name))) for family, names in NAMES.items() for name in names for frame in FRAMES]
    rows += [(family, _template(notice)) for family, notice in NOTICES.items() for _ in FRAMES]
    return df.sparkSession.createDataFrame(rows, "family string, words array<string>")


def _held(notice: str) -> Column:
    """Share of a notice's different words that the column ``words`` holds."""
    words = sorted(set(_template(notice)))
    return F.size(F.array_intersect(F.array(*map(F.lit, words)), "words")) / len(words)


def _overlap(family: str) -> Column:
    """1 where the column ``words`` holds a name of the family in full, else the held share of its notice."""
    names = "|".join(re.escape(" ".join(_template(name))) for name in NAMES.get(family, []))
    share = _held(NOTICES[family]) if family in NOTICES else F.lit(0.0)
    return F.when(F.concat_ws(" ", "words").rlike(f"(?:^| )(?:{names})(?: |$)"), 1.0).otherwise(share) if names else share


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", confirmed: float = 0.8) -> DataFrame:
    """Find paragraphs that state a licence, and the family.

    Returns one row per such paragraph: the id column, ``paragraph`` (its number from 0),
    ``family`` (one of ``FAMILIES`` or ``unknown``), ``score`` (probability of being a
    licence) and ``overlap`` (1 for a family's full name, else the share of the closest
    notice's words that it holds). A family is only named with an overlap of ``confirmed``
    or more.

    Null, empty and blank texts have no paragraphs. Ids may be null or repeat; each row is
    scanned. A table without ordinary paragraphs trains on the examples alone. Other columns
    of ``docs`` are not read.
    """
    text = F.col(text_column).cast("string")
    paragraphs = lambda column: F.split(column, PARAGRAPH_END)
    lines = docs.select(F.col(id_column), F.posexplode(paragraphs(text)).alias("paragraph", "line")).where("trim(line) != ''")
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    examples = _examples(docs)
    # Half of each example, from every start, stands for notices that are cut or run on.
    half = F.floor(F.size("words") / 2).cast("int")
    cuts = examples.where(F.size("words") > 3).select("family", F.explode(F.sequence(F.lit(1), half + 1)).alias("at"), "words", half.alias("half")).select(
        "family", F.slice("words", F.col("at"), F.col("half") + 1).alias("words")
    )
    known = examples.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES)))).select("family", "words").unionByName(cuts)
    # The least hashes over all rows: the same sample in every run, from every part of the table.
    sample = docs.where(text.isNotNull()).select(text.alias("text"), F.xxhash64(F.col(id_column), text).alias("order")).orderBy("order").limit(SAMPLE_DOCUMENTS)
    plain_line = ~F.lower("line").rlike(LICENCE_WORDS)
    held_out = F.pmod(F.xxhash64("line"), F.lit(2)) == 1
    ordinary = F.greatest(*map(_held, NOTICES.values())) < ORDINARY
    plain = (
        sample.select(F.explode(paragraphs(F.col("text"))).alias("line")).where(plain_line & ~held_out & (F.trim("line") != ""))
        .select(F.lit(NONE).alias("family"), _words(F.col("line")).alias("words")).where(ordinary)
    )
    label = F.array_position(F.array(*map(F.lit, [NONE, *FAMILIES])), F.col("family")) - 1
    train = hashing.transform(
        _grams(known.unionByName(plain).select(label.cast("double").alias("label"), "words"))
    )
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=0.001, standardization=False).fit(cut_lineage(train.select("label", "features").coalesce(4)))
    scored = model.transform(hashing.transform(_grams(lines.select(id_column, "paragraph", "line", _words(F.col("line")).alias("words")))))
    score = 1 - F.col("p")[0]
    likely = cut_lineage(scored.select(id_column, "paragraph", "line", vector_to_array("probability").alias("p")).where(score > 0.5))
    allowed = FALSE_ALARMS * lines.where(plain_line & held_out).count()
    alarms = likely.where(plain_line & held_out).select(score.alias("score"), _words(F.col("line")).alias("words")).where(ordinary)
    n = alarms.count()
    if n > allowed:
        limit = alarms.select(F.percentile_approx("score", 1 - allowed / n, 10_000)).first()[0]
        likely = likely.where(score > limit)
    compared = likely.select(id_column, "paragraph", "p", _words(F.col("line")).alias("words")).select(
        id_column, "paragraph", score.alias("score"),
        F.array(*[
            F.struct(F.element_at("p", i).alias("p"), F.lit(family).alias("family"), _overlap(family).alias("overlap"))
            for i, family in enumerate(FAMILIES, 2)
        ]).alias("families"),
    )
    best = F.array_max(F.filter("families", lambda f: f["overlap"] >= confirmed))
    return compared.withColumn("best", best).select(
        id_column, "paragraph", F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"), "score",
        F.coalesce("best.overlap", F.array_max("families.overlap")).alias("overlap"),
    )
