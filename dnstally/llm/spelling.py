"""Group words with their likely misspellings: words that differ by one character.

Each word gets an end mark and is turned to start at every place (its permuterm rotations). An edited
character then comes last, so two words that differ by a replaced character have rotations that are
equal up to their last character. If a character was added, the longer word's rotation without it is
a whole rotation of the shorter one. Sorting the rotations puts both kinds side by side, as groups
with one key. A group has at most one word for each character of the alphabet and one more, however
many words there are.

A rare word's form is its most frequent neighbour, and its root is where the forms lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.session import snapshot

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = "\0"

# Words that count: their least length and number of occurrences.
LEAST_LENGTH = 6
LEAST_COUNT = 5

# A form occurs at least so many times as often as the word.
FORM_RATIO = 5

# A count of up to 2**63 is FORM_RATIO times another at most 27 times over, and steps double every round.
ROOT_ROUNDS = 5


def letter_runs(text: str, least: int = LEAST_LENGTH) -> Column:
    """The runs of letters in a text that have at least `least` letters, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least},}}"), 0)
    return F.transform(runs, lambda run: F.translate(run, CAPITALS, CAPITALS.lower()))


def _turned(word: Column, start: Column) -> Column:
    """The marked word from character `start` on (0 is the first), then what comes before."""
    return F.concat(F.substring(word, start + 1, F.length(word)), F.lit(END), F.substring(word, F.lit(1), start))


def rotation_keys(words: DataFrame) -> DataFrame:
    """The keys under which words (word, n) meet their neighbours.

    A key is a rotation, or one without its last character (`skips`). Leaving out any character of a
    run of equal ones gives the same shorter word, so only the run's first one counts (`leads`).
    """
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("start"))
    turned = turned.withColumn("rotation", _turned(F.col("word"), F.col("start")))
    left_out = F.substring("word", F.col("start"), F.lit(1))
    leads = (F.col("start") == 1) | (left_out != F.substring("word", F.col("start") - 1, F.lit(1)))
    whole = F.struct(F.col("rotation").alias("key"), F.lit(False).alias("skips"), F.lit(False).alias("leads"))
    part = F.struct(
        F.substring("rotation", F.lit(1), F.length("word")).alias("key"), F.lit(True).alias("skips"), leads.alias("leads")
    )
    keys = F.when(F.col("start") == 0, F.array(whole)).otherwise(F.array(whole, part))
    return turned.select("word", "n", F.inline(keys))


def near_words(words: DataFrame) -> DataFrame:
    """Of each word (word, n) that has any: n_near, its number of neighbours, and the best one.

    `best` has `less` (its n, negative) and `word`: the neighbour with the largest n, then the
    smallest in code-point order.
    """
    member = F.struct((-F.col("n")).alias("less"), "word", "skips", "leads")
    groups = rotation_keys(words).groupBy("key").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def near(one: Column, two: Column) -> Column:
        return (one["word"] != two["word"]) & ((one["skips"] & two["skips"]) | one["leads"] | two["leads"])

    found = groups.select("members", F.explode("members").alias("one")).select(
        F.col("one.word").alias("word"), F.filter("members", lambda two: near(F.col("one"), two)).alias("near")
    )
    best = F.array_min(F.transform("near", lambda two: F.struct(two["less"].alias("less"), two["word"].alias("word"))))
    return (
        found.where(F.size("near") > 0)
        .select("word", F.size("near").alias("n_near"), best.alias("best"))
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add `root` to words with their forms: the last word on the way from form to form."""
    steps = snapshot(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    for _ in range(ROOT_ROUNDS):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = snapshot(steps.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Words with their neighbours and forms, from a table with a row per occurrence (column word).

    Words shorter than LEAST_LENGTH characters or with fewer than LEAST_COUNT occurrences are left
    out, as are nulls. Two words are near if they differ by one added, missing or replaced character.

    Columns: word; n, its occurrences; n_near, its near words; form, the near word of largest n (then
    the smallest), if that is FORM_RATIO times the word's own, with its form_n; root, the word that
    forms lead to in the end, or the word itself. Other columns are ignored.
    """
    counted = occurrences.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    words = snapshot(counted.where(F.col("n") >= LEAST_COUNT))
    has_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.word")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n"),
    )
    return _with_roots(snapshot(forms)).select("word", "form", "root", "n", "n_near", "form_n")


def document_words(documents: DataFrame) -> DataFrame:
    """Every occurrence of a word in the documents' texts that is long enough to have variants."""
    return documents.select(F.explode(letter_runs("text")).alias("word"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of a folder's documents."""
    return spelling_variants(document_words(spark.read.parquet(f"{folder}/documents.parquet")))
