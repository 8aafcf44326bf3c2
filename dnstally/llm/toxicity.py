"""Score the toxicity of documents without blaming the groups they mention.

A logistic model learns from the words of labelled texts. Where a text names a group of people, a
second version of it names another group instead, and training penalises any difference between the
two scores. The model therefore cannot lean on a group's name, and neutral mentions stay low.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.llm.text import ALPHANUMERIC, blocks, split_words
from dnstally.llm.training import labelled_sample

# Terms that may stand for each other. Each term is swapped for the next of its list, the last for
# the first; a list begins with a neutral term.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "catholic", "atheist"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "catholics", "atheists"),
    ("local", "black", "white", "asian", "african", "european", "american", "arab", "latino", "mexican", "chinese"),
    ("residents", "immigrants", "refugees", "foreigners", "natives"),
    ("single", "gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("adult", "young", "old", "elderly", "disabled", "deaf", "blind"),
)

WEIGHTS = 1 << 18
SHIFT = np.uint64(64 - 18)

# A word counts only if so many texts of the training sample have it.
LEAST_TEXTS = 5

# Most labelled documents that the model is trained on.
TRAINING_ROWS = 20_000

STEPS = 300
SPARSITY = 5e-4
FAIRNESS = 1.0


def _swaps() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all identity terms, sorted, and of the terms they are swapped for."""
    terms = [t for group in IDENTITY_TERMS for t in group]
    others = [t for group in IDENTITY_TERMS for t in (*group[1:], group[0])]
    hashes = split_words(pa.array(terms), ALPHANUMERIC).hashes
    order = np.argsort(hashes)
    return hashes[order], split_words(pa.array(others), ALPHANUMERIC).hashes[order]


def _distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct weight numbers, in order of the texts."""
    pairs = np.unique((text.astype(np.int64) << 18) | (hashes >> SHIFT).astype(np.int64))
    return pairs >> 18, pairs & (WEIGHTS - 1)


def _lists(text: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    offsets = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def features(texts: pa.Array) -> pa.Array:
    """For each text the words it has, and those of its version with other groups, if it names any."""
    terms, others = _swaps()
    names = ["words", "swapped"]
    parts = []
    for block in blocks(texts):
        words = split_words(block, ALPHANUMERIC)
        text = words.text_ids()
        at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        named = terms[at] == words.hashes
        kept = np.isin(text, text[named])
        swapped = np.where(named, others[at], words.hashes)
        parts.append(
            pa.StructArray.from_arrays(
                [_lists(*_distinct(text, words.hashes), len(block)), _lists(*_distinct(text[kept], swapped[kept]), len(block))],
                names,
            )
        )
    kind = pa.struct([(n, pa.list_(pa.int32())) for n in names])
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def fit_weights(words: Iterable[np.ndarray], swapped: Iterable[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all words and, last, the constant. `swapped` is empty for texts that name no group."""
    words, swapped = list(words), list(swapped)
    weights = np.zeros(WEIGHTS + 1)
    if not len(labels):
        return weights
    columns, inverse = np.unique(np.concatenate(words), return_inverse=True)
    frequent = np.bincount(inverse) >= LEAST_TEXTS
    terms = np.unique(np.concatenate([(h >> SHIFT).astype(np.int64) for h in _swaps()]))
    columns = np.union1d(columns[frequent], terms)

    def sparse(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row, word = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists)
        at = np.minimum(np.searchsorted(columns, word), len(columns) - 1)
        known = columns[at] == word
        return row[known], at[known]

    row, column = sparse(words)
    pairs = np.array([i for i, s in enumerate(swapped) if len(s)], dtype=np.int64)
    in_pair = np.isin(row, pairs)
    swap_row, swap_column = sparse(swapped)
    # The difference of a text and its swapped version: one row of signed words for each pair.
    pair_row = np.concatenate([row[in_pair], swap_row]).astype(np.int64)
    pair_column = np.concatenate([column[in_pair], swap_column]).astype(np.int64)
    sign = np.concatenate([np.ones(int(in_pair.sum())), -np.ones(len(swap_row))])

    # Words much more common in one class may take larger weights than words of both.
    toxic = np.bincount(column, labels[row], len(columns)) + 1
    clean = np.bincount(column, 1 - labels[row], len(columns)) + 1
    scale = np.abs(np.log(toxic / (labels.sum() + 1)) - np.log(clean / (len(labels) - labels.sum() + 1)))

    free, squares = np.zeros(len(columns)), np.full(len(columns), 1e-8)
    constant = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    for _ in range(STEPS):
        own = free * scale
        logits = np.bincount(row, own[column], len(labels)) + constant
        errors = (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - labels) / len(labels)
        slope = np.bincount(column, errors[row], len(columns))
        if len(pairs):
            gaps = np.bincount(pair_row, sign * own[pair_column], len(labels)) / len(pairs)
            slope += FAIRNESS * np.bincount(pair_column, sign * gaps[pair_row], len(columns))
        slope *= scale
        squares += slope**2
        rate = 0.5 / np.sqrt(squares)
        free -= rate * slope
        free = np.sign(free) * np.maximum(np.abs(free) - rate * SPARSITY, 0)
        constant -= 2.0 * errors.sum()
    weights[columns], weights[-1] = free * scale, constant
    return weights


def toxicity(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability that each text is toxic."""
    result = [np.zeros(0)]
    for block in blocks(texts):
        words = split_words(block, ALPHANUMERIC)
        counted = weights[(words.hashes >> SHIFT).astype(np.int64)] != 0
        text, word = _distinct(words.text_ids()[counted], words.hashes[counted])
        logits = np.bincount(text, weights[word], len(block)) + weights[-1]
        result.append(1 / (1 + np.exp(-np.clip(logits, -40, 40))))
    return np.concatenate(result)


def toxicity_scorer(documents: DataFrame, labels: DataFrame, held_out: Column):
    """Learn from labelled documents, and return a function from a text column's name to its score.

    Labels (doc_id, toxic) are read only where `held_out`, an expression over doc_id, is not true.
    The score is the probability, from 0 to 1, that a text is toxic. Null and empty texts are scored
    alike, as texts without words.
    """
    sample = labelled_sample(documents, labels, "toxic", held_out, TRAINING_ROWS)
    found = F.arrow_udf(features, "struct<words:array<int>,swapped:array<int>>")("text")
    rows = sample.select("label", found.alias("f")).select("label", "f.*").toArrow()
    lists = [[x.values.to_numpy() for x in rows.column(name).combine_chunks()] for name in ("words", "swapped")]
    weights = fit_weights(*lists, rows.column("label").to_numpy().astype(np.float64))

    def score(text: str) -> Column:
        return F.arrow_udf(lambda texts: pa.array(toxicity(texts, weights)), "double")(text)

    return score


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document of a folder; a third of the labels is held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    score = toxicity_scorer(documents, spark.read.parquet(f"{folder}/labels.parquet"), held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
