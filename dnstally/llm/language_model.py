"""Score texts with a hashed maximum-entropy language model.

The probability of a token given the tokens before it has two factors. A softmax over CLASSES
classes is computed from weights that hashed n-gram and skip features of the context select. Within
its class, a token's probability follows its count, plus one, in the training texts; each class
keeps the mass of one unseen token. Classes come from a token's ending, so every token has one
without a lookup.

The hashed weights are of fixed size and hold what is common to many contexts. What follows each
single pair of tokens is kept besides, in a table that grows with the training texts: a class's
probability is the softmax's, mixed with the share of the class after the same two tokens. One
occurrence of each class that followed a pair is given to the softmax, so that what happened once
is not taken for a habit. A pair that no class followed twice therefore says nothing, and is left out.

Each task trains the class weights on its own texts by mini-batch gradient steps from a shared
start, and the steps of all tasks are averaged, row by row, by how often a task used the row.
Token counts cover all training texts. The most frequent tokens' counts go to every task as an
array of bounded size; the few remaining tokens are joined with the full table of counts.

A token is known by 64 bits: its class and a hash of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.llm.partials import PARTIAL_SCHEMA, added_up, partial_table
from dnstally.llm.text import NOT_SPACE, blocks, mixed, split_words
from dnstally.session import snapshot

CLASSES = 64
CLASS_BITS = np.uint64(CLASSES - 1)
FEATURE_ROWS = 1 << 14  # numbers of 16 bits, which numpy sorts fastest
BATCH = 8192
STEP = 0.5

# Bytes of text whose tokens are counted together before they are shuffled.
COUNTED_BYTES = 8 << 20

# Pairs of tokens are marked in a table of this many bits, 8 MB, whatever their number.
MARK_BITS = 26

# Most tokens whose counts are sent to every task (8 bytes each for the token and its count).
FREQUENT_TOKENS = 1 << 18

END = np.uint64(0)
EDGE = np.uint64(1) << np.uint64(40)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tokens of texts, each text closed by END, and where each text's tokens begin and end."""
    words = split_words(texts, NOT_SPACE)
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    kind = mixed(last * np.uint64(257) + before + np.uint64(1)) % np.uint64(CLASSES - 1) + np.uint64(1)
    keys = np.insert((words.hashes & ~CLASS_BITS) | kind, words.first[1:], END)
    return keys, words.first + np.arange(len(words.first))


def context_hashes(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of the features of each token's context: its last two tokens, its last token, the one
    before the last, and the classes of its last three."""
    place = np.arange(len(keys)) - np.repeat(first[:-1], np.diff(first))
    back = []
    for n in (1, 2, 3):
        earlier = np.full(len(keys), EDGE, np.uint64)
        earlier[n:] = keys[:-n]
        back.append(np.where(place >= n, earlier, EDGE))
    one, two, three = back
    kinds = ((one & CLASS_BITS) << np.uint64(12)) | ((two & CLASS_BITS) << np.uint64(6)) | (three & CLASS_BITS)
    features = (one * np.uint64(3) + mixed(two), one + np.uint64(1), two + np.uint64(5), kinds + np.uint64(7))
    return np.stack([mixed(f * np.uint64(0x9E3779B97F4A7C15)) for f in features])


def weight_rows(hashes: np.ndarray) -> np.ndarray:
    """Rows of the weight table for hashed features."""
    return (hashes >> np.uint64(50)).astype(np.int16)


def followers(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The last two tokens before each token, as a hash, with the token's class in the lowest bits."""
    return (hashes[0] & ~CLASS_BITS) | (keys & CLASS_BITS)


def class_logits(rows: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Logits of the classes, one row for each token, kept where their exponentials are finite."""
    logits = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        logits += weights.take(row, axis=0)
    logits += bias
    return np.clip(logits, -60, 60, out=logits)


def run_sums(rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of each run of rows. Short runs, which are most, are added side by side."""
    sums, sizes = rows.take(begins, axis=0), np.diff(begins, append=len(rows))
    for run in np.flatnonzero(sizes > 8):
        sums[run] = rows[begins[run] : begins[run] + sizes[run]].sum(axis=0)
    short = np.flatnonzero((sizes > 1) & (sizes <= 8))
    for place in range(1, 8):
        short = short[sizes[short] > place]
        sums[short] += rows.take(begins[short] + place, axis=0)
    return sums


def train(texts: Iterator[pa.Array], bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights after one pass of gradient steps over texts, and how often each row was used."""
    weights = np.zeros((FEATURE_ROWS, CLASSES), np.float32)
    used = np.zeros(FEATURE_ROWS)
    for array in texts:
        for block in blocks(array):
            keys, first = token_keys(block)
            rows, kinds = weight_rows(context_hashes(keys, first)), (keys & CLASS_BITS).astype(np.int64)
            for low in range(0, len(keys), BATCH):
                part, kind = rows[:, low : low + BATCH], kinds[low : low + BATCH]
                errors = class_logits(part, weights, bias)
                np.exp(errors, out=errors)
                errors /= errors.sum(axis=1, keepdims=True)
                errors[np.arange(len(kind)), kind] -= 1
                for row in part:
                    order = np.argsort(row, kind="stable")
                    placed = row[order]
                    begins = np.flatnonzero(np.diff(placed, prepend=np.int16(-1)))
                    touched = placed[begins]
                    used[touched] += np.diff(begins, append=len(row))
                    slope = run_sums(errors.take(order, axis=0), begins)
                    slope *= (STEP / np.sqrt(used[touched] + 10)).astype(np.float32)[:, None]
                    weights[touched] -= slope
    return weights, used


@dataclass(frozen=True)
class Model:
    """What scoring needs of a trained model; its size is bounded by the constants above."""

    train_tokens: int
    train_types: int
    bias: np.ndarray
    weights: np.ndarray
    class_log_totals: np.ndarray  # log10 of each class's tokens + types + 1
    frequent: np.ndarray  # sorted keys
    frequent_logs: np.ndarray  # log10 of their counts + 1
    marks: np.ndarray  # bits of the pairs that have counts of their own


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for counted in blocks(batch.column(0), COUNTED_BYTES):
            # Finding words takes many times the text's size, so it goes by smaller blocks than the counting.
            singles, pairs = [], []
            for block in blocks(counted):
                keys, first = token_keys(block)
                singles.append(keys)
                pairs.append(followers(context_hashes(keys, first), keys))
            for pair, values in ((False, singles), (True, pairs)):
                found, n = np.unique(np.concatenate(values), return_counts=True)
                columns = [pa.array(np.full(len(found), pair)), pa.array(found.view(np.int64)), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["pair", "token", "n"])


def count_tokens(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a one-column table of texts holds: occurrences n of each token; and for each pair of tokens
    (context) how often it was followed (n_after), and the occurrences of each class after it (after).

    Only pairs that one class followed more than once are kept.
    """
    context = F.col("token").bitwiseAND(-CLASSES)
    found = (
        texts.mapInArrow(_count, "pair boolean, token bigint, n bigint")
        .repartition("pair", context)
        .withColumn("context", context)
        .groupBy("pair", "context", "token")
        .agg(F.sum("n").alias("n"))
        .groupBy("pair", "context")
        .agg(F.sum("n").alias("n_after"), F.map_from_entries(F.collect_list(F.struct("token", "n"))).alias("after"))
        .where((F.col("n_after") > F.size("after")) | ~F.col("pair"))
    )
    found = snapshot(found)
    return found.where("NOT pair").select(F.explode("after").alias("token", "n")), found.where("pair").drop("pair")


def marked_pairs(pairs: DataFrame) -> np.ndarray:
    """A table of 2**MARK_BITS bits that marks the pairs, so that most others need not be looked up."""
    slot = F.shiftrightunsigned("context", 64 - MARK_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    words = pairs.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return marks


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the most frequent tokens, at most FREQUENT_TOKENS, sorted by key."""
    level = F.floor(F.log2("n") * 8)
    room, least = FREQUENT_TOKENS, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    chosen = counts.where(level >= least) if least is not None else counts.limit(0)
    table = chosen.toArrow()
    keys, n = table.column("token").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def fit(texts: DataFrame, counts: DataFrame, pairs: DataFrame) -> Model:
    """Train on a one-column table of texts, for which count_tokens gave `counts` and `pairs`."""
    kind = F.col("token").bitwiseAND(CLASSES - 1)
    by_class = counts.groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    n, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_class:
        n[row["kind"]], types[row["kind"]] = row["n"], row["types"]
    bias = np.log((n + 1) / (n + 1).sum()).astype(np.float32)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, used = train((batch.column(0) for batch in batches), bias)
        yield from partial_table(weights * used[:, None], used)

    weights, used = added_up(texts.mapInArrow(steps, PARTIAL_SCHEMA), FEATURE_ROWS, CLASSES)
    weights /= np.maximum(used, 1)[:, None]
    keys, frequent_n = _frequent(counts)
    return Model(int(n.sum()), int(types.sum()), bias, weights, np.log10(n + types + 1), keys, np.log10(frequent_n + 1), marked_pairs(pairs))


_SCAN_FIELDS = [
    ("n_tokens", pa.int64()),
    ("n_known", pa.int64()),
    ("log_counts", pa.float64()),
    ("class_score", pa.float64()),
    ("others", pa.list_(pa.int64())),
    ("followers", pa.list_(pa.int64())),
    ("log_chances", pa.list_(pa.float32())),
]
_SCAN = (
    "struct<n_tokens:bigint,n_known:bigint,log_counts:double,class_score:double,others:array<bigint>,"
    "followers:array<bigint>,log_chances:array<float>>"
)


def _scan(texts: pa.Array, model: Model) -> pa.Array:
    parts = []
    for block in blocks(texts):
        keys, first = token_keys(block)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        hashes, kinds = context_hashes(keys, first), (keys & CLASS_BITS).astype(np.int64)
        rows, chances = weight_rows(hashes), np.zeros(len(keys), np.float32)
        for low in range(0, len(keys), BATCH):
            logits = class_logits(rows[:, low : low + BATCH], model.weights, model.bias)
            kind = kinds[low : low + BATCH]
            own = logits[np.arange(len(kind)), kind]
            chances[low : low + BATCH] = (own - np.log(np.exp(logits, out=logits).sum(axis=1))) / np.log(10)
        at = np.searchsorted(model.frequent, keys)
        at[at == len(model.frequent)] = 0
        known = model.frequent[at] == keys if len(model.frequent) else np.zeros(len(keys), bool)
        logs = np.where(known, model.frequent_logs[at], 0) if len(model.frequent) else np.zeros(len(keys))
        total = lambda values: np.bincount(text, values, len(first) - 1)
        offsets = np.concatenate([[0], np.cumsum(total(~known))]).astype(np.int32)
        slots = hashes[0] >> np.uint64(64 - MARK_BITS)
        marked = (model.marks[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
        ends = pa.array(np.concatenate([[0], np.cumsum(total(marked))]).astype(np.int32))
        columns = [
            pa.array(np.diff(first), pa.int64()),
            pa.array(total(known).astype(np.int64)),
            pa.array(total(logs), pa.float64()),
            pa.array(total(np.where(marked, 0, chances) - model.class_log_totals[kinds]), pa.float64()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[~known].view(np.int64))),
            pa.ListArray.from_arrays(ends, pa.array(followers(hashes, keys)[marked].view(np.int64))),
            pa.ListArray.from_arrays(ends, pa.array(chances[marked])),
        ]
        parts.append(pa.StructArray.from_arrays(columns, [name for name, _ in _SCAN_FIELDS]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(_SCAN_FIELDS))


def _class_scores(scanned: DataFrame, pairs: DataFrame) -> DataFrame:
    """The log10 probability of the classes of each row's tokens that follow marked pairs."""
    tokens = scanned.select("row", F.explode(F.arrays_zip("followers", "log_chances")).alias("t"))
    tokens = tokens.select("row", F.col("t.followers").alias("token"), F.col("t.log_chances").alias("log_chance"))
    own = F.coalesce(F.try_element_at("after", "token") - 1, F.lit(0))
    mixture = F.log10((own + F.size("after") * F.pow(F.lit(10.0), "log_chance")) / F.col("n_after"))
    score = F.when(F.col("n_after").isNull(), F.col("log_chance")).otherwise(mixture)
    # Maps take far more memory than their shuffled size tells, so the table of pairs is never broadcast.
    return tokens.join(pairs.hint("merge"), F.col("token").bitwiseAND(-CLASSES) == F.col("context"), "left").groupBy("row").agg(F.sum(score).alias("_pair_score"))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every document by a model trained on those for which `held_out` is not true.

    Tokens are runs of characters other than ASCII white space, A-Z in lower case, and one end of
    text. Columns: doc_id; held_out; n_tokens; n_known, tokens that the training texts have;
    train_tokens; base_score, the log10 probability of the text by token counts alone, with one
    count added for each token and one unseen token; score, the model's log10 probability.

    A null text is an empty one: it has its end only. Each row is scored by its own text, also if its
    doc_id is null or repeated. Other columns are ignored. Without training texts every token is unseen.
    """
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = rows.where(~F.col("held_out")).select("text")
    counts, pairs = count_tokens(texts)
    model = fit(texts, counts, pairs)

    @F.arrow_udf(_SCAN)
    def scan(column: pa.Array) -> pa.Array:
        return _scan(column, model)

    scanned = rows.select("doc_id", "held_out", scan("text").alias("s")).select("doc_id", "held_out", "s.*")
    scanned = snapshot(scanned.withColumn("row", F.monotonically_increasing_id()))
    others = (
        scanned.select("row", F.explode("others").alias("token"))
        .join(counts, "token")
        .groupBy("row")
        .agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    )
    logs = F.col("log_counts") + F.coalesce("_logs", F.lit(0.0))
    log_total = float(np.log10(model.train_tokens + model.train_types + 1))
    summed = scanned.drop("others", "followers", "log_chances").join(_class_scores(scanned, pairs), "row", "left").join(others, "row", "left")
    return summed.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * log_total).alias("base_score"),
        (logs + F.col("class_score") + F.coalesce("_pair_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents of a folder; one in seven, by id, is held out from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
