"""Language of texts by compression: the dictionary that helps most names the language.

For each language a raw-content zstandard dictionary is cut from known texts. A text is
then compressed once with each, in chunks, so that its beginning does not become a better
dictionary than the language's own. The smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armazem.llm import flat

CHUNK = 1 << 13
#: Short matches tell languages apart in short texts.
LEVEL = 5
PARAMETERS = {"min_match": 3, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
#: Bounds of the sample that dictionaries are cut from, per language.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 300, 350


def _classify(dictionaries: dict[str, bytes], margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(dictionaries)
        parameters = zstandard.ZstdCompressionParameters.from_level(LEVEL, **PARAMETERS)
        coders = []
        for name in names:
            raw = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=parameters)
            coders.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=parameters))
        for piece in flat.slices(batches, "text"):
            languages, scores, sure = [], [], []
            for text, letters in zip(piece["text"], piece["letters"].to_pylist()):
                if not letters:
                    languages.append("und")
                    scores.append(0.0)
                    sure.append(False)
                    continue
                data = text.as_buffer()
                sizes = np.array([sum(len(c.compress(data[at : at + CHUNK])) for at in range(0, len(data), CHUNK)) for c in coders])
                order = np.argsort(sizes, kind="stable")
                gain = float(1 - sizes[order[0]] / sizes[order[1]]) if len(order) > 1 else 1.0
                languages.append(names[order[0]])
                scores.append(gain)
                sure.append(gain >= margin)
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                ["id", "language", "score", "reliable"],
            )

    return run


def identify_language(
    docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text", margin: float = 0.01
) -> DataFrame:
    """Predict the language of every text.

    ``known`` has ``text`` and ``lang``. Up to ``SAMPLE_TEXTS`` of its texts per language,
    the first ``SAMPLE_CHARACTERS`` of each, become the dictionary; this bounds only what is
    learned. Whole texts are classified.

    Returns one row per input row: the id column, ``language``, ``score`` (share of bytes
    that the best dictionary saves over the second best, 0 to 1) and ``reliable`` (the score
    reaches ``margin``; a narrower result is rejected there but still named).

    Null and empty texts and texts without a letter are ``und`` with score 0. Equal sizes go
    to the first language in order of name. With one known language all texts with letters
    are taken for it, with none all are ``und``. Ids may be null or repeat.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (
        known.where("lang is not null and text is not null")
        .select("lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
        .withColumn("_n", F.row_number().over(pick)).where(F.col("_n") <= SAMPLE_TEXTS)
        .groupBy("lang").agg(F.concat_ws("\n", F.array_sort(F.collect_list("text"))).alias("text"))
    )
    dictionaries = {r["lang"]: r["text"].encode() for r in sample.collect() if len(r["text"]) > 8}
    letters = F.coalesce(F.col(text_column).cast("string").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(dictionaries))
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"), letters.alias("letters"))
    found = texts.mapInArrow(_classify(dictionaries, margin), "id bigint, language string, score double, reliable boolean")
    return found.withColumnRenamed("id", id_column)
