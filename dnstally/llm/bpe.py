"""Encode texts to token ids with a byte-pair vocabulary, and decode them.

The vocabulary file is one that the tokenizers library writes for a lower-casing model whose words
end in a suffix symbol. A word's bytes are symbols of a doubly linked list. A queue holds the ranks
of neighbouring pairs that may merge; the best one merges, and entries whose symbols have changed
since are skipped. Decoding looks up each id's string and joins them.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.llm.text import NOT_SPACE, blocks, utf8_parts

VOCABULARY = "word_bpe_49k.json"

# Words whose ids a task keeps at hand. When it has so many new ones, it forgets those not used since
# it last had so many.
KNOWN_WORDS = 3 << 16

# Text whose distinct words are encoded together.
ENCODED_BYTES = 1 << 22

# Places of the parts of a pair of ids, and of a queue entry.
PAIR_BITS = 24
PLACE_BITS = 32
PLACES = (1 << PLACE_BITS) - 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it has one, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Merge ranks, ids and the word rule of a vocabulary file."""

    def __init__(self, description: str):
        content = json.loads(description)
        model = content["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.inner = [ids[c] for c in byte_symbols()]
        self.final = [ids[c + suffix] for c in byte_symbols()]
        self.ranks = {ids[a] << PAIR_BITS | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        strings = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for string, i in [*ids.items(), *self.special.items()]:
            strings[i] = string
        self.strings = pa.array(strings)

    def merge(self, word: str) -> bytes:
        """Ids of one word, as 32-bit numbers.

        `best` has the rank of each symbol's merge with the next one, or -1. A queue entry is such a
        rank with the symbol's place, and is stale if the symbol has another rank by now.
        """
        data, rank_of, merged = word.encode(), self.ranks.get, self.merged
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.final[data[-1]]
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        best = [rank_of(a << PAIR_BITS | b, -1) for a, b in zip(symbols, symbols[1:])]
        queue = [rank << PLACE_BITS | i for i, rank in enumerate(best) if rank >= 0]
        best.append(-1)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, left = entry >> PLACE_BITS, entry & PLACES
            if best[left] != rank:
                continue
            right = after[left]
            symbols[left] = symbol = merged[rank]
            symbols[right] = best[right] = best[left] = -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                best[left] = rank = rank_of(symbol << PAIR_BITS | symbols[following], -1)
                if rank >= 0:
                    heapq.heappush(queue, rank << PLACE_BITS | left)
            previous = before[left]
            if previous >= 0:
                best[previous] = rank = rank_of(symbols[previous] << PAIR_BITS | symbol, -1)
                if rank >= 0:
                    heapq.heappush(queue, rank << PLACE_BITS | previous)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def _found_anew(self, word: str) -> bytes:
        if len(self.known) >= KNOWN_WORDS:
            self.known, self.known_before = {}, self.known
        ids = self.known[word] = self.known_before.get(word) or self.merge(word)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, as 32-bit numbers; strings of special tokens in it become those tokens."""
        if "<" in text and (parts := self.special_pattern.split(text))[1:]:
            return b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self.encode(p) for p in parts)
        if not text.isascii():
            # A capital sigma is lowered alone, not by its place in the word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # Letters alone, or before one mark, are most of any text and need no search.
        if text.isalpha():
            return self.known.get(text) or self._found_anew(text)
        if text[-1:] in (",", ".") and text[:-1].isalpha():
            words = (text[:-1], text[-1])
        else:
            words = self.words.findall(text)
        return b"".join([self.known.get(word) or self._found_anew(word) for word in words])


@lru_cache(maxsize=1)
def _loaded(description: str) -> Vocabulary:
    return Vocabulary(description)


def _encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Ids of texts. No token crosses white space, so each distinct run of other characters is encoded once."""
    data, offsets = utf8_parts(texts)
    inside = NOT_SPACE[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = inside[1:] != inside[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
    runs = pieces.indices.to_numpy()
    ids = [vocabulary.encode(piece) for piece in pieces.dictionary.to_pylist()]
    sizes = np.array([len(i) for i in ids], np.int64) // 4
    flat = np.frombuffer(b"".join(ids), np.int32)
    # Lay out the ids of every run in text order.
    size = sizes[runs]
    ends_of_runs = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(ends_of_runs[-1]) + np.repeat((np.cumsum(sizes) - sizes)[runs] - ends_of_runs[:-1], size)
    return pa.ListArray.from_arrays(pa.array(ends_of_runs[np.searchsorted(cuts, offsets)], pa.int32()), pa.array(flat[place]))


def _encoded(texts: pa.Array, description: str) -> pa.Array:
    parts = [_encode_block(block, _loaded(description)) for block in blocks(texts, ENCODED_BYTES)]
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])


def _decoded(ids: pa.Array, description: str) -> pa.Array:
    strings = _loaded(description).strings
    lists = pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values))
    return pc.binary_join(lists, " ")


def read_vocabulary(folder: str | None = None) -> str:
    """The content of the vocabulary file in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode(text: str, vocabulary: str) -> Column:
    """Token ids of a text column; none for a null or empty text."""
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(vocabulary)
    return F.arrow_udf(lambda texts: _encoded(texts, shared.value), "array<int>")(text)


def decode(ids: str, vocabulary: str) -> Column:
    """The text that a column of token ids stands for: the vocabulary's strings, joined by a space."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)
    return F.arrow_udf(lambda lists: _decoded(lists, shared.value), "string")(ids)


def encoded_documents(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Each document's doc_id with the token ids of its whole text and the text they decode to.

    Every row gives one row. Other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer_folder)
    ids = documents.select("doc_id", encode("text", vocabulary).alias("ids"))
    return ids.select("doc_id", "ids", decode("ids", vocabulary).alias("decoded"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of a folder's documents, with digests of their ids and of the decoded texts."""
    encoded = encoded_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
