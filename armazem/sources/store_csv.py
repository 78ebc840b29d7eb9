"""Store-sales CSV exports: separator sniffing, header normalisation, cell parsing.

The exports arrive as text lines ``(ficheiro, linha, texto)``; line 1 of each
file is its header. Each file uses ``;`` when its header line contains one,
else ``,``. Fields split on the separator outside double quotes; a quoted
field loses its quotes and ``""`` becomes ``"``. Header spellings and column
order vary by file, so columns are matched by their normalised name.

Everything runs as Spark expressions; header normalisation uses a character
table derived from the Unicode database at import time.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.text import strip

# Normalised names of the columns a store export carries.
STORE_COLUMNS = (
    "vendas_id", "cliente_id", "data", "primeiro_nome", "ultimo_nome", "email", "genero",
    "distrito", "concelho", "data_nascimento", "nif", "produtos_id", "produtos_nome", "marca",
    "produto_categoria", "produto_subcategoria", "produtos_preco",
)

# Cell texts read as missing values (the default null tokens of pandas' CSV
# reader), in addition to the empty cell.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _field_pattern(sep: str) -> str:
    # Every field is matched together with the separator before it (the line
    # gets one prepended), so no match is empty and no field is skipped. Only a
    # field that starts with a quote is a quoted one. Possessive groups keep the
    # matcher from recursing, so a cell may have any length.
    s = "\\" + sep
    return rf'{s}("(?:[^"]++|"")*+"[^{s}]*+|[^{s}]*+)'


def split_fields(line: Column, sep: Column) -> Column:
    """Cells of a CSV line, with the given one-character separator (';' or ',')."""
    framed = F.concat(sep, line)
    raw = F.when(sep == ";", F.regexp_extract_all(framed, F.lit(_field_pattern(";")), 1)).otherwise(
        F.regexp_extract_all(framed, F.lit(_field_pattern(",")), 1)
    )
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def normalize_name(name: str) -> str:
    """Header normal form: strip, lower-case, drop accents, ' ' and '-' to '_', drop '.'."""
    decomposed = unicodedata.normalize("NFKD", name.strip().lower())
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.replace(" ", "_").replace("-", "_").replace(".", "")


def _decomposition_table() -> tuple[str, str, dict[str, str]]:
    """Characters whose NFKD form without combining marks differs, and those forms.

    Built from the Unicode database for the Basic Multilingual Plane. The first
    two texts pair characters with their one-letter forms; combining marks come
    last and map to nothing (deleted by ``translate``). The mapping holds the
    characters that become several, such as ligatures.
    """
    source, target, marks, several = [], [], [], {}
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            source.append(ch)
            target.append(base)
        elif len(base) > 1:
            several[ch] = base
    return "".join(source + marks), "".join(target), several


_DECOMPOSE_FROM, _DECOMPOSE_TO, _SEVERAL = _decomposition_table()
_SEVERAL_TEXT = "\x01".join(f"{ch}\x02{base}" for ch, base in _SEVERAL.items())


def normalize_name_column(c: Column) -> Column:
    """:func:`normalize_name` as a Spark expression (strip, lower, drop accents, '_' for ' ' and '-', no '.')."""
    bare = F.translate(F.lower(strip(c)), _DECOMPOSE_FROM, _DECOMPOSE_TO)
    letters = F.str_to_map(F.lit(_SEVERAL_TEXT), F.lit("\x01"), F.lit("\x02"))
    spelled = F.array_join(F.transform(F.split(bare, ""), lambda ch: F.coalesce(F.try_element_at(letters, ch), ch)), "")
    return F.translate(F.when(bare.rlike(r"[^\x00-\x7F]"), spelled).otherwise(bare), " -.", "__")


def export_headers(lines: DataFrame) -> DataFrame:
    """One row per header cell: ficheiro, pos (from 1), raw cell, normalised name, sep."""
    heads = (
        lines.where(F.col("linha") == 1)
        .select("ficheiro", "texto")
        .dropDuplicates(["ficheiro"])
        .withColumn("sep", F.when(F.col("texto").contains(";"), F.lit(";")).otherwise(F.lit(",")))
    )
    cells = heads.select(
        "ficheiro", "sep", F.posexplode(split_fields(F.col("texto"), F.col("sep"))).alias("pos0", "raw")
    )
    return cells.select(
        "ficheiro",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "raw",
        normalize_name_column(F.col("raw")).alias("name"),
        "sep",
    )


def normalize_store_headers(lines: DataFrame) -> DataFrame:
    """Raw and normalised header names of every export file."""
    return export_headers(lines).select("ficheiro", "pos", "raw", "name")


def _header_map(lines: DataFrame, check_unique: bool = True) -> DataFrame:
    """Per file its separator and ``places``: where each of the store columns stands (null: absent)."""
    heads = export_headers(lines)
    if check_unique:
        dup = heads.groupBy("ficheiro", "name").count().where(F.col("count") > 1).take(1)
        if dup:
            raise ValueError(
                f"store export {dup[0]['ficheiro']} has two header cells that normalise to {dup[0]['name']!r}"
            )
    maps = heads.groupBy("ficheiro").agg(
        F.first("sep").alias("sep"),
        F.map_from_entries(F.collect_list(F.struct("name", "pos"))).alias("columns"),
    )
    places = F.array(*[F.try_element_at("columns", F.lit(name)) for name in STORE_COLUMNS])
    return maps.select("ficheiro", "sep", places.alias("places"))


def null_if_token(c: Column) -> Column:
    """Empty cells and the missing-value tokens become null; others stay verbatim."""
    return F.when((c == "") | c.isin(list(NULL_TOKENS)), F.lit(None).cast("string")).otherwise(c)


def read_store_csv(lines: DataFrame, check_unique: bool = True) -> DataFrame:
    """One all-text row per data line, columns matched by normalised header name.

    Output columns: ficheiro, linha and the 17 :data:`STORE_COLUMNS`. Raises if
    a file's header normalises to one name twice.
    """
    data = lines.where(F.col("linha") > 1).dropDuplicates(["ficheiro", "linha"])
    return _parse_lines(data, _header_map(lines, check_unique))


def _parse_lines(data: DataFrame, heads: DataFrame) -> DataFrame:
    """Cells of the data lines in the order of the store columns, by each file's header map."""
    joined = data.join(heads, "ficheiro", "inner")
    cells = split_fields(F.col("texto"), F.col("sep"))
    joined = joined.select("ficheiro", "linha", cells.alias("_cells"), "places")
    out = [F.col("ficheiro"), F.col("linha")]
    for i, name in enumerate(STORE_COLUMNS):
        cell = F.try_element_at(F.col("_cells"), F.col("places")[i])
        out.append(null_if_token(cell).alias(name))
    return joined.select(*out)


def file_lines(files: DataFrame) -> DataFrame:
    """(ficheiro, linha, texto) from whole files (ficheiro, value)."""
    lines = files.select(
        "ficheiro",
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "texto"),
    )
    return lines.select("ficheiro", (F.col("pos") + 1).cast("long").alias("linha"), "texto")


def read_store_files(files: DataFrame) -> DataFrame:
    """:func:`read_store_csv` for whole files ``(ficheiro, value)``, few enough for their headers to be broadcast.

    Headers are taken from the start of each file, so that the files are split
    into lines only once, and lines are compared only where a file name repeats.
    """
    first = F.regexp_replace(F.substring_index("value", "\n", 1), r"\r\z", "")
    heads = _header_map(files.select("ficheiro", F.lit(1).alias("linha"), first.alias("texto")))
    data = file_lines(files).where(F.col("linha") > 1)
    if not files.groupBy("ficheiro").count().where(F.col("count") > 1).isEmpty():
        data = data.dropDuplicates(["ficheiro", "linha"])
    return _parse_lines(data, F.broadcast(heads))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files from storage into ``(ficheiro, linha, texto)`` lines.

    Each file is read whole so that line numbers are exact; the file name is
    the last path segment. A missing path raises.
    """
    files = spark.read.text(path, wholetext=True).select(
        # Spark gives the name as part of a URL, in which a plus sign stands for itself.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("ficheiro"), "value"
    )
    return file_lines(files)
