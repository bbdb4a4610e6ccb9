"""Exact deduplication by recipes of content-defined chunks, with built-in functions only.

Each text is read once and cut where its own content says so. Equal chunks get equal identifiers,
and two texts are equal exactly when their lists of identifiers, their recipes, are. No document
is ever shuffled: recipes are a hundredth of its size, and of the chunks only those that seem to
occur twice are compared, each at most once per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.binding import evaluate_once
from tickloom.llm.selection import text_hash
from tickloom.llm.words import WHITE_SPACE
from tickloom.llm.workspace import keep, workspace
from tickloom.operators.lookup import join_lookup
from tickloom.scratch import MaterializedResult, materialize, store

# Within these bounds, a chunk ends after an anchor: seven bytes whose first and last each pass a
# one-in-eight test. Those two are at the same place in their character in nearly every script.
MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 768, 4096
_ANCHOR_BYTES, _ANCHOR_ODDS = 7, 8


def without_white_space(text: Column) -> Column:
    """`text` less all ASCII white space. Plain replacing is far cheaper than a pattern."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group (doc_id, text) rows whose texts are equal after `normalize`.

    Returns for every row doc_id, keep_id, group_size, kept, text_sha256 (of the normalized text)
    and text_hash. The row with the longest original text stays, then that with the smallest id.
    The result is exact whatever the `fingerprint`; a weak one only costs time.

    A null text counts as empty. A null id loses ties. Of repeated rows, exactly one is `kept`.
    Other columns are ignored, and an empty table gives no rows.
    """
    with workspace(docs.sparkSession):
        chunked = materialize(_with_chunks(docs, normalize, fingerprint))
        recipes = _with_chunk_manifests(chunked)
        merit = F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "row_id")
        groups = recipes.groupBy("recipe").agg(
            F.min(merit).alias("best"), F.count("*").alias("group_size")
        )
        copied = groups.where("group_size > 1")
        grouped = join_lookup(
            recipes, copied, ["recipe"], "left", key_rows="group_size"
        )
        return keep(
            grouped.select(
                "doc_id",
                F.nvl2("best", "best.doc_id", "doc_id").alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (F.col("row_id") == F.coalesce("best.row_id", "row_id")).alias("kept"),
                "text_sha256",
                "text_hash",
            )
        )


def content_defined_chunks(text: Column) -> Column:
    """The UTF-8 bytes of `text` in chunks, each byte written as the character of that number.

    Cuts depend on nearby bytes and not on positions, so texts that share a passage soon cut it
    alike. Working on bytes makes that hold for every script.
    """
    anchor = f"[{_build_anchor_char_class(0)}].{{{_ANCHOR_BYTES - 2}}}[{_build_anchor_char_class(1)}]"
    slack = MAX_CHUNK_BYTES - MIN_CHUNK_BYTES - _ANCHOR_BYTES
    pattern = (
        f"(?s).{{{MIN_CHUNK_BYTES}}}.{{0,{slack}}}?{anchor}|.{{1,{MAX_CHUNK_BYTES}}}"
    )
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
    )


def _build_anchor_char_class(place: int) -> str:
    chosen = (
        byte
        for byte in range(256)
        if zlib.crc32(bytes([place, byte])) % _ANCHOR_ODDS == 0
    )
    return "".join(f"\\x{byte:02x}" for byte in chosen)


def _with_chunks(
    docs: DataFrame,
    normalize: Callable[[Column], Column],
    fingerprint: Callable[[Column], Column],
) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    normal = docs.select(
        "doc_id",
        text_hash(),
        F.length(text).alias("length"),
        evaluate_once(normalize(text)).alias("normal"),
    )
    return (
        normal.withColumn("text_sha256", F.sha2("normal", 256))
        .withColumn("chunks", content_defined_chunks(F.col("normal")))
        .withColumn(
            "fingerprints", F.transform("chunks", lambda chunk: fingerprint(chunk))
        )
        .withColumn("row_id", F.monotonically_increasing_id())
        .drop("normal")
    )


def _with_chunk_manifests(chunked: DataFrame) -> DataFrame:
    """Add `recipe`. A chunk's identifier is its fingerprint and, where needed, a variant."""
    pairs = F.arrays_zip(
        F.col("fingerprints").alias("fingerprint"), F.col("chunks").alias("chunk")
    )
    placed = chunked.select("row_id", F.posexplode(pairs)).select(
        "row_id", "pos", "col.*"
    )
    variants = _resolve_fingerprint_collisions(chunked, placed)
    narrow = chunked.drop("chunks")
    if not variants.row_count:
        return narrow.withColumnRenamed("fingerprints", "recipe")
    of_rows = (
        join_lookup(placed, variants, ["fingerprint", "chunk"])
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "variant"))).alias("variants"))
    )
    recipe = F.struct("fingerprints", "variants")
    return narrow.join(of_rows, "row_id", "left").withColumn("recipe", recipe)


def _resolve_fingerprint_collisions(
    chunked: DataFrame, placed: DataFrame
) -> MaterializedResult:
    """Compare the bytes behind each repeated fingerprint, and number the chunks that differ."""
    uses = chunked.select(F.explode("fingerprints").alias("fingerprint")).groupBy(
        "fingerprint"
    )
    repeated = uses.count().where("count > 1")
    suspects = placed.select("fingerprint", "chunk")
    distinct = join_lookup(
        suspects, repeated, ["fingerprint"], "left_semi", key_rows="count"
    )
    variant = (
        F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")) - 1
    )
    return store(
        distinct.distinct().withColumn("variant", variant).where("variant > 0")
    )
