"""The running-totals store: read its cells back into columns, merge new counts, lay totals out
as cells again, and check its integrity.

A store row key is `salt|slot|hour|domain|main_domain|level|target_ip|user_type|province`, with
two cells: the total as decimal text and the day. Merges are a union plus one partially
aggregated group-by on the eight key parts, never a read-modify-write of single cells, and the
result is written as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnstally.config import NO_DOMAIN_LEVEL, NO_MAIN_DOMAIN, DomainRules
from dnstally.functions.keys import KEY_PARTS, composite_key, key_rest, key_salt, salt_of, salted_row_key
from dnstally.operators.counts import to_cells
from dnstally.operators.domains import enriched_counts

TOTALS_SCHEMA = T.StructType(
    [T.StructField("row_key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in KEY_PARTS]
    + [T.StructField("total_count", T.LongType()), T.StructField("day", T.StringType())]
)

FAMILY = "f"
COUNT_QUALIFIER = "dns_cnt"
DAY_QUALIFIER = "day"


def _cells_by_key(cells: DataFrame, family: str, count_qualifier: str, day_qualifier: str) -> DataFrame:
    """One row per row_key with its count and day cell values in `family` (null when absent)."""
    is_count = (F.col("family") == family) & (F.col("qualifier") == count_qualifier)
    is_day = (F.col("family") == family) & (F.col("qualifier") == day_qualifier)
    return cells.groupBy("row_key").agg(
        F.max(F.when(is_count, F.col("value"))).alias("_count"),
        F.max(F.when(is_day, F.col("value"))).alias("_day"),
        F.max(is_count.cast("int")).alias("_has_count"),
        F.max(is_day.cast("int")).alias("_has_day"),
    )


def read_totals(
    cells: DataFrame,
    family: str = FAMILY,
    count_qualifier: str = COUNT_QUALIFIER,
    day_qualifier: str = DAY_QUALIFIER,
) -> DataFrame:
    """Store cells back to columns: the eight key parts, total_count and day per row key.

    Keys whose rest does not have exactly eight parts, or whose count is not decimal digits
    (or does not fit a bigint), are left out.
    """
    by_key = _cells_by_key(cells, family, count_qualifier, day_qualifier)
    parts = F.split(key_rest(F.col("row_key")), r"\|", -1)
    total = F.when(F.col("_count").rlike(r"\A[0-9]+\z"), F.col("_count").try_cast("bigint"))
    out = by_key.where(F.col("_has_count") == 1).withColumn("_parts", parts).withColumn("total_count", total)
    out = out.where((F.size("_parts") == len(KEY_PARTS)) & F.col("total_count").isNotNull())
    return out.select(
        "row_key",
        *[F.col("_parts")[i].alias(name) for i, name in enumerate(KEY_PARTS)],
        "total_count",
        F.col("_day").alias("day"),
    )


def unreadable_cells(cells: DataFrame) -> DataFrame:
    """The cells of the keys that read_totals leaves out."""
    return cells.join(read_totals(cells).select("row_key"), "row_key", "left_anti")


def rekeyed_totals(totals: DataFrame, rules: DomainRules | None = None) -> DataFrame:
    """Totals whose keys carry each name's main domain and level, whatever they carried before.

    Keys that then agree in all parts become one, with the sum of their totals.
    """
    day = F.substring("hour", 1, 8)
    counts = totals.withColumn("day", day).withColumnRenamed("total_count", "query_count")
    merged = enriched_counts(counts, rules).groupBy(*KEY_PARTS).agg(F.sum("query_count").alias("total_count"))
    row_key = salted_row_key(composite_key(*[F.col(c) for c in KEY_PARTS]))
    return merged.select(row_key.alias("row_key"), *KEY_PARTS, "total_count", day.alias("day"))


def new_totals_side(counts: DataFrame, main_domain: str | None = None, domain_level: str | None = None) -> DataFrame:
    """Five-minute counts shaped as the new side of a merge (placeholders for domain analysis)."""
    return counts.select(
        "slot",
        "hour",
        "domain",
        (F.col(main_domain) if main_domain else F.lit(NO_MAIN_DOMAIN)).alias("main_domain"),
        (F.col(domain_level).cast("string") if domain_level else F.lit(NO_DOMAIN_LEVEL)).alias("domain_level"),
        "target_ip",
        "user_type",
        "province",
        F.col("query_count").alias("new_count"),
    )


def merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new counts into stored totals.

    `stored` has read_totals columns; `new` has the eight key parts and new_count. One row per key
    on either side: stored_count and new_count (0 if absent), total_count = their sum, day = the
    stored day if present, else the first 8 characters of hour. Keys compare as exact text.
    """
    left = stored.select(
        *KEY_PARTS,
        F.col("total_count").alias("stored_count"),
        F.lit(0).cast("bigint").alias("new_count"),
        F.col("day").alias("_stored_day"),
    )
    right = new.select(
        *KEY_PARTS,
        F.lit(0).cast("bigint").alias("stored_count"),
        F.col("new_count").cast("bigint"),
        F.lit(None).cast("string").alias("_stored_day"),
    )
    merged = left.unionByName(right).groupBy(*KEY_PARTS).agg(
        F.sum("stored_count").alias("stored_count"),
        F.sum("new_count").alias("new_count"),
        F.max("_stored_day").alias("_stored_day"),
    )
    return merged.select(
        *KEY_PARTS,
        F.coalesce(F.col("_stored_day"), F.substring("hour", 1, 8)).alias("day"),
        "stored_count",
        "new_count",
        (F.col("stored_count") + F.col("new_count")).alias("total_count"),
    )


def sink_cells(
    merged: DataFrame,
    cells: DataFrame,
    family: str = FAMILY,
    count_qualifier: str = COUNT_QUALIFIER,
    day_qualifier: str = DAY_QUALIFIER,
) -> DataFrame:
    """The store after a merge, in cell layout.

    Keys with new counts get two fresh cells (total and day) under their salted row key; every
    other stored cell is kept as it was, including a missing day cell.
    """
    updated = (
        merged.where(F.col("new_count") > 0)
        .withColumn("row_key", salted_row_key(composite_key(*[F.col(c) for c in KEY_PARTS])))
    )
    fresh = to_cells(updated, family, count_qualifier, day_qualifier, "total_count")
    touched = updated.select(F.col("row_key").alias("_touched"))
    # Cells stored twice are identical, so a plain distinct (a hash aggregate) keeps one of each.
    kept = (
        cells.select("row_key", "family", "qualifier", "value")
        .distinct()
        .join(touched, F.col("row_key") == F.col("_touched"), "left_anti")
    )
    return kept.unionByName(fresh)


def store_problems(
    cells: DataFrame,
    family: str = FAMILY,
    count_qualifier: str = COUNT_QUALIFIER,
    day_qualifier: str = DAY_QUALIFIER,
) -> DataFrame:
    """Every problem of every row key: bad_salt, bad_parts, missing_count, bad_count, missing_day,
    day_mismatch. Clean keys are absent."""
    k = _cells_by_key(cells, family, count_qualifier, day_qualifier)
    rest = key_rest(F.col("row_key"))
    parts = F.split(rest, r"\|", -1)
    hour_part = F.get(parts, 1)
    checks = [
        ("bad_salt", rest.isNull() | (key_salt(F.col("row_key")) != salt_of(F.coalesce(rest, F.lit(""))))),
        ("bad_parts", rest.isNull() | (F.size(parts) != len(KEY_PARTS))),
        ("missing_count", F.coalesce(F.col("_has_count"), F.lit(0)) == 0),
        ("bad_count", (F.col("_has_count") == 1) & ~F.coalesce(F.col("_count").rlike(r"\A[0-9]+\z"), F.lit(False))),
        ("missing_day", F.coalesce(F.col("_has_day"), F.lit(0)) == 0),
        (
            "day_mismatch",
            (F.col("_has_day") == 1) & hour_part.isNotNull()
            & ~F.col("_day").eqNullSafe(F.substring(hour_part, 1, 8)),
        ),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return k.select("row_key", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("problem"))


def totals_of_day(merged: DataFrame, day: str) -> DataFrame:
    """One day's merged totals (days compare as exact text)."""
    return merged.where(F.col("day") == day).select(*KEY_PARTS, "day", "total_count")


def write_day(totals: DataFrame, path: str) -> None:
    """Write totals partitioned by day, replacing only the days present in `totals`."""
    (
        totals.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


DAY_EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KEY_PARTS]
    + [T.StructField("total_count", T.LongType()), T.StructField("day", T.StringType())]
)


def read_days(spark, path: str) -> DataFrame:
    """Read a day-partitioned export with its declared schema, so days stay text."""
    return spark.read.schema(DAY_EXPORT_SCHEMA).parquet(path)


def write_snapshot(df: DataFrame, root: str, version: int) -> str:
    """Write a merged store as a new, never edited snapshot `root/version=<n>`; returns its path.

    Refuses to write over an existing version, so a merge can only produce a new snapshot.
    """
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path
