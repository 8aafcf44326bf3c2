"""Find passages of benchmark items in training documents.

Both sides are fingerprinted by winnowing: every window of SPAN words keeps the smallest hash of the
GRAM-word sequences in it. A passage of SPAN words that occurs on both sides therefore always has
the same fingerprint on both, so joining fingerprints misses none. A joined fingerprint is then
extended to its whole window, and the windows' words are compared, so that a hash never decides
alone.

Items with fewer than SPAN words form one window of their own length; documents are fingerprinted
at those lengths too.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.llm.row_keys import with_row_keys
from dnstally.llm.text import ALPHANUMERIC, Words, blocks, mixed, split_words
from dnstally.session import snapshot

SPAN = 10
GRAM = 5

# Fingerprints of the benchmark are marked in a bit table of this many bits, which is sent to every
# task so that most document windows need not be joined. Its size does not depend on the data.
FILTER_BITS = 22

# Window tables up to this size are broadcast to the document side.
BROADCAST_BYTES = 32 << 20
WINDOW_BYTES = 128  # of a window, its words aside

_WINDOWS = "struct<n_words:bigint,windows:array<struct<print:bigint,start:int,length:int,words:string>>>"
_WINDOW_TYPE = pa.struct([("print", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("words", pa.string())])


def window_prints(hashes: np.ndarray, span: int) -> np.ndarray:
    """The fingerprint of each run of `span` words: the smallest hash of its short sequences."""
    gram = min(GRAM, span)
    if len(hashes) < span:
        return np.zeros(0, np.uint64)
    sequences = np.zeros(len(hashes) - gram + 1, np.uint64)
    for i in range(gram):
        sequences = sequences * np.uint64(0x100000001B3) + hashes[i : i + len(sequences)]
    sequences = mixed(sequences)
    prints = sequences[: len(hashes) - span + 1].copy()
    for i in range(1, span - gram + 1):
        np.minimum(prints, sequences[i : i + len(prints)], out=prints)
    return prints


def _windows(words: Words, span: int, wanted: np.ndarray | None, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """First words and fingerprints of windows that lie within one text and are marked in `wanted`.

    With `whole`, only texts of exactly `span` words count.
    """
    prints = window_prints(words.hashes, span)
    text = words.text_ids()
    keep = text[: len(prints)] == text[span - 1 :] if len(prints) else np.zeros(0, bool)
    if whole:
        keep &= words.counts[text[: len(prints)]] == span
    if wanted is not None:
        slot = prints >> np.uint64(64 - FILTER_BITS)
        keep &= (wanted[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
    at = np.flatnonzero(keep)
    return at, prints[at].view(np.int64)


def _found(texts: pa.Array, spans: Sequence[int], wanted: np.ndarray | None) -> pa.Array:
    """The windows of texts as a column of _WINDOWS. Without `wanted`, texts are benchmark items."""
    parts = []
    for block in blocks(texts):
        words = split_words(block, ALPHANUMERIC)
        raw, first = words.data.tobytes(), words.first
        rows = []
        for span in spans:
            at, prints = _windows(words, span, wanted, whole=wanted is None and span < SPAN)
            rows += [(i, span, p) for i, p in zip(at.tolist(), prints.tolist())]
        rows.sort()
        starts, ends = words.starts, words.ends
        cuts = np.searchsorted(np.array([r[0] for r in rows], dtype=np.int64), first)
        owner = np.repeat(first[:-1], np.diff(cuts))
        windows = pa.StructArray.from_arrays(
            [
                pa.array([r[2] for r in rows], pa.int64()),
                pa.array(np.array([r[0] for r in rows], dtype=np.int64) - owner, pa.int32()),
                pa.array([r[1] for r in rows], pa.int32()),
                pa.array([b" ".join(raw[starts[j] : ends[j]] for j in range(i, i + n)).decode() for i, n, _ in rows], pa.string()),
            ],
            fields=list(_WINDOW_TYPE),
        )
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), windows)
        parts.append(pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), lists], ["n_words", "windows"]))
    kind = pa.struct([("n_words", pa.int64()), ("windows", pa.list_(_WINDOW_TYPE))])
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _find(text: str, spans: Sequence[int], wanted: np.ndarray | None = None) -> Column:
    @F.arrow_udf(_WINDOWS)
    def find(texts: pa.Array) -> pa.Array:
        return _found(texts, spans, wanted)

    return find(text)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Each distinct window of the items: print, length, words, the ids of the items that have it, and
    a digest of those ids, the same for all windows that the same items have."""
    return (
        items.select("item_id", F.explode(_find("text", range(1, SPAN + 1))["windows"]).alias("w"))
        .groupBy("w.print", "w.length", "w.words")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        .withColumn("owners", F.sha2(F.to_json("items"), 256))
    )


def filter_table(windows: DataFrame) -> np.ndarray:
    """The bit table of the windows' fingerprints; at most 2**FILTER_BITS values reach the driver."""
    slots = windows.select(F.shiftrightunsigned("print", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()
    marked = np.zeros(1 << FILTER_BITS, np.uint8)
    marked[slots.column("slot").to_numpy()] = 1
    return np.packbits(marked, bitorder="little")


def find_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """What each document shares with benchmark items: one row per row of `documents`.

    Columns: doc_id; n_words; n_hit, the words that lie in a shared window; items, the ids of the
    items with shared windows, sorted.

    Texts are compared as words of digits, lower-cased letters and characters beyond ASCII. A null
    or empty text has no words and shares nothing. An item without an id marks words but is not
    listed. Rows that repeat a doc_id each get what all rows of that id share. Other columns of
    either table are ignored. Without items nothing is shared.
    """
    listed = snapshot(benchmark_windows(items))
    windows = listed.drop("items")
    n_bytes = windows.agg(F.sum(F.octet_length("words") + WINDOW_BYTES)).first()[0] or 0
    spans = sorted(r.length for r in windows.select("length").distinct().collect())
    wanted = filter_table(windows)
    scanned = snapshot(
        documents.select("doc_id", _find("text", spans, wanted).alias("found")).select("doc_id", "found.*")
    )
    candidates = scanned.select("doc_id", F.explode("windows").alias("w")).select("doc_id", "w.*")
    joined = candidates.join(
        F.broadcast(windows) if n_bytes <= BROADCAST_BYTES else windows, ["print", "length", "words"]
    )
    span = F.struct(F.col("start").alias("low"), (F.col("start") + F.col("length")).alias("high"))
    hits = snapshot(joined.groupBy("doc_id").agg(F.collect_set(span).alias("_spans"), F.collect_set("owners").alias("_owners")))
    covered = F.aggregate(
        F.array_sort("_spans"),
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("total")),
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["high"]).alias("upto"),
            (a["total"] + F.greatest(F.lit(0), s["high"] - F.greatest(a["upto"], s["low"]))).alias("total"),
        ),
        lambda a: a["total"],
    )
    # Item lists may be long, so each is kept once and meets a document once, not with every window.
    lists = listed.select("owners", "items").dropDuplicates(["owners"])
    found = (
        hits.select("doc_id", F.explode("_owners").alias("owners"))
        .join(lists, "owners")
        .groupBy("doc_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("_items"))
    )
    hits = hits.select(F.col("doc_id").alias("_id"), covered.cast("long").alias("_n_hit"))
    found = found.select(F.col("doc_id").alias("_item_id"), "_items")
    reported = scanned.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return reported.join(found, F.col("doc_id").eqNullSafe(F.col("_item_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("_n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("_items", F.array().cast(items.select(F.array("item_id")).schema[0].dataType)).alias("items"),
    )


def without_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with any benchmark item, in their own columns.

    Each row is judged by its own text, also if its doc_id is null or repeated.
    """
    rows, key = with_row_keys(documents)
    found = find_passages(rows.select(F.col(key).alias("doc_id"), "text"), items)
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias(key)), key, "left_anti").select(*documents.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report for every document of a folder the benchmark passages in it."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
