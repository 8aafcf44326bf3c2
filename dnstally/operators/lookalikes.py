"""Names one typing error away from another name.

Two names that differ by one error are equal once the place of the error is left out, or its two
characters are put in order. Each name is listed under such texts, and equal texts are joined. A text
has at most one name for each place and character, however many names there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLACED, SWAPPED, ADDED, REMOVED = "replaced", "swapped", "added", "removed"


def _keys(name: str, longer: str, shorter: str) -> Column:
    """(change, place, text) for each error a name can be part of.

    `longer` is the change in which this name has the character more, `shorter` the one in which it
    has it less. Leaving out any of several equal neighbours gives the same text, so the first counts.
    """
    text = F.col(name)

    def key(change: str, place: Column, value: Column) -> Column:
        return F.struct(F.lit(change).alias("change"), place.alias("place"), value.alias("text"))

    def char(i: Column) -> Column:
        return F.substring(text, i, F.lit(1))

    def around(i: Column, width: int, middle: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), middle, F.substring(text, i + width, F.length(text)))

    places = F.sequence(F.lit(1), F.length(text))
    firsts = F.filter(places, lambda i: (i == 1) | (char(i) != char(i - 1)))
    pairs = F.filter(places, lambda i: (i < F.length(text)) & (char(i) != char(i + 1)))
    in_order = lambda i: F.concat(F.least(char(i), char(i + 1)), F.greatest(char(i), char(i + 1)))
    return F.concat(
        F.transform(places, lambda i: key(REPLACED, i, around(i, 1, F.lit("")))),
        F.transform(pairs, lambda i: key(SWAPPED, i, around(i, 2, in_order(i)))),
        F.transform(firsts, lambda i: key(longer, F.lit(0), around(i, 1, F.lit("")))),
        F.array(key(shorter, F.lit(0), text)),
    )


def lookalikes(names: DataFrame, ratio: int = 10) -> DataFrame:
    """Pairs of names (name, n) of which one turns into the other by one typing error.

    Columns: lookalike, target, change (what the error did to the target: added, removed, replaced or
    swapped), lookalike_count and target_count, which is at least `ratio` times the former.
    """
    rare = names.where("length(name) > 0").select(F.col("name").alias("lookalike"), F.col("n").alias("lookalike_count"), F.inline(_keys("name", ADDED, REMOVED)))
    common = names.where((F.col("n") >= ratio) & (F.length("name") > 0)).select(
        F.col("name").alias("target"), F.col("n").alias("target_count"), F.inline(_keys("name", REMOVED, ADDED))
    )
    far_more = (F.col("target_count") >= ratio * F.col("lookalike_count")) & (F.col("lookalike") != F.col("target"))
    return rare.join(common, ["change", "place", "text"]).where(far_more).select(
        "lookalike", "target", "change", "lookalike_count", "target_count"
    )
