"""Group documents whose SimHash fingerprints differ in few bits.

Distinct fingerprints are compared exactly, in tiles. A tile holds the fingerprints with the same
population counts of their four 16-bit quarters. Flipping a bit changes one count by one, so two
fingerprints within the radius lie in tiles whose counts differ by no more than the radius in
total; all other pairs of tiles are skipped. Within a pair of tiles numpy compares all
fingerprints by exclusive-or and bit count.

Large tiles are cut into pieces by a hash, so the work of one group of rows is bounded.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.llm.groups import join_groups
from dnstally.llm.row_keys import keyed_texts, with_row_keys
from dnstally.llm.text import blocks, utf8_parts
from dnstally.operators.components import connected_components
from dnstally.session import snapshot

SHINGLE_WORDS = 3
RADIUS = 2

# Fingerprints of a tile, and of its neighbours, that are compared as one group of rows.
TILE_ROWS = 1 << 14
NEIGHBOUR_ROWS = 1 << 18

# Fingerprint pairs that are compared at once.
COMPARED = 1 << 21


def _hashes(text: bytes) -> list[int]:
    words = text.lower().split()
    if len(words) <= SHINGLE_WORDS:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    runs = zip(*(words[i:] for i in range(SHINGLE_WORDS)))
    return [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The 64-bit fingerprint of each text: a bit is set if over half of its shingles' hashes have it."""
    result = [np.zeros(0, np.int64)]
    for block in blocks(texts):
        data, offsets = utf8_parts(block)
        raw = data.tobytes()
        hashes = [_hashes(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        prints = np.zeros(len(hashes), np.uint64)
        for i, own in enumerate(hashes):
            if own:
                bits = np.unpackbits(np.array(own, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(own)
                prints[i] = np.packbits(majority, bitorder="little").view(np.uint64)[0]
        result.append(prints.view(np.int64))
    return np.concatenate(result)


def fingerprint(text: str) -> Column:
    return F.arrow_udf(lambda texts: pa.array(fingerprints(texts)), "bigint")(text)


def _quarters(bits: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(bits, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]


def _tile(quarters: list[Column]) -> Column:
    """One number for the four population counts; a shift of the counts never leaves its own place."""
    return sum(((q + RADIUS) * 32**i for i, q in enumerate(quarters)), F.lit(0))


def _nearby(tile: str) -> Column:
    """The tile and every later one within the radius; earlier ones have it among their own."""
    shifts = [s for s in product(range(-RADIUS, RADIUS + 1), repeat=4) if sum(map(abs, s)) <= RADIUS]
    steps = sorted(sum(d * 32**i for i, d in enumerate(s)) for s in shifts)
    return F.explode(F.array(*[F.col(tile) + step for step in steps if step >= 0]))


def _linked(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs from left and right that differ in 1 to RADIUS bits."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    step = max(1, COMPARED // max(1, len(right)))
    for low in range(0, len(left), step):
        part = left[low : low + step]
        distance = np.bitwise_count(part[:, None] ^ right[None, :])
        i, j = np.nonzero((distance <= RADIUS) & (distance > 0))
        found.append((part[i], right[j]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _spanning_links(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links that join the same fingerprints as the given pairs do, at most one for each fingerprint."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[one] != root[two]).any():
        low = np.minimum(root[one], root[two])
        np.minimum.at(root, root[one], low)
        np.minimum.at(root, root[two], low)
        while (root != root[root]).any():
            root = root[root]
    own = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[own], "b": nodes[root[own]]})


def _compare_tile(rows: pd.DataFrame) -> pd.DataFrame:
    prints, own = rows["print"].to_numpy(), rows["own"].to_numpy()
    return _spanning_links(*_linked(prints[own], prints[~own]))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column print) within RADIUS bits."""
    tiled = prints.select("print", _tile(_quarters(F.col("print"))).alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.count("*").alias("rows"))
    around = sizes.select("rows", _nearby("tile").alias("tile")).groupBy("tile").agg(F.sum("rows").alias("near"))
    # At most 17 ** 4 tiles exist, so their sizes can be broadcast.
    pieces = F.broadcast(
        snapshot(
            sizes.join(around, "tile").select(
                "tile",
                F.ceil(F.col("rows") / TILE_ROWS).cast("int").alias("own_pieces"),
                F.ceil(F.col("near") / NEIGHBOUR_ROWS).cast("int").alias("near_pieces"),
            )
        )
    )

    def piece(count: str) -> Column:
        return F.pmod(F.xxhash64("print"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    own = (
        tiled.join(pieces, "tile")
        .select("tile", "print", piece("own_pieces").alias("i"), each("near_pieces").alias("j"), F.lit(True).alias("own"))
    )
    near = (
        tiled.select("print", _nearby("tile").alias("tile"))
        .join(pieces, "tile")
        .select("tile", "print", each("own_pieces").alias("i"), piece("near_pieces").alias("j"), F.lit(False).alias("own"))
    )
    return own.unionByName(near).groupBy("tile", "i", "j").applyInPandas(_compare_tile, "a bigint, b bigint")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint and group: one row per row of `documents`.

    Columns: doc_id; fingerprint; component_id, the smallest doc_id that a chain of fingerprints
    within RADIUS bits reaches. Shingles are SHINGLE_WORDS words with A-Z in lower case; a shorter
    text is one shingle. A null text or one without words has fingerprint zero, which links like any
    other. Null ids never name a group that has another id. Other columns are ignored.
    """
    printed = snapshot(documents.select("doc_id", fingerprint("text").alias("print")))
    prints = snapshot(printed.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")))
    components, _ = connected_components(fingerprint_links(prints))
    placed = prints.join(components.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", "n_rows", F.coalesce("component", "print").alias("component")
    )
    placed = snapshot(placed)
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_prints"))
    groups = join_groups(placed, names, "component", "n_prints").select("print", "component_id", "n_rows")
    return join_groups(printed, groups, "print", "n_rows").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group, one with the smallest id, in the columns of `documents`."""
    rows, key = with_row_keys(documents)
    stays = near_duplicates(keyed_texts(rows, key)).where(F.col("doc_id") == F.col("component_id"))
    return rows.join(stays.select(F.col("doc_id.row").alias(key)), key, "left_semi").select(*documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and groups of near-duplicates of the documents of a folder."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
