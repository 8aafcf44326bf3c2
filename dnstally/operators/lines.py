"""Log lines to parsed queries: split, validate, look up the client, assign a status.

Every step is a column expression or the broadcast range join, so a line's whole journey from
raw text to status runs in one pipelined stage. The shuffles are the one on the message id that
removes copies (a log read as a single split gets it up front, to spread the parse) and the
partially aggregated counting after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dnstally.config import JobSettings
from dnstally.functions.domains import clean_domain
from dnstally.functions.network import first_answer_ip, ipv4_number
from dnstally.functions.text import full_match, split_fields
from dnstally.functions.times import day_text, five_minute_slot, hour_text
from dnstally.operators.ranges import ProvinceRanges, lookup_user_types
from dnstally.sources.log import MESSAGE_ID, distinct_messages


def fence(df: DataFrame, columns: Sequence[str] | None = None, keep: Column | None = None) -> DataFrame:
    """Pass `columns` of every row (of the rows where `keep` holds) through a one-row generator.

    Catalyst moves filters below projections by copying the projected expressions into the
    filter, where they are evaluated again for every reference (projections share common
    subexpressions, filters do not). A generator's output is never copied that way, so the parse
    below the fence runs once per line however many conditions later test its results; `keep`
    filters inside the generator itself.
    """
    columns = list(columns or df.columns)
    # The message id passes beside the generator unchanged, so a partitioning on it survives.
    passed = [c for c in MESSAGE_ID if c in columns]
    record = F.array(F.struct(*[F.col(c) for c in columns if c not in passed]))
    if keep is not None:
        record = F.when(keep, record)  # a null array generates no row
    return df.select(*passed, F.inline(record)).select(*columns)


def with_fields(log: DataFrame, settings: JobSettings) -> DataFrame:
    """Add fields (array) and n_fields (null for a null line)."""
    fields = split_fields(F.col("value"), settings.log.delimiter)
    return log.withColumn("fields", fields).withColumn(
        "n_fields", F.when(F.col("value").isNotNull(), F.size("fields"))
    )


def with_field_checks(df: DataFrame, settings: JobSettings) -> DataFrame:
    """Add f0_ok.. (one per rule, whole-field matches) and is_valid (enough fields, all match)."""
    checks = []
    for i, rule in enumerate(settings.log.rules):
        df = df.withColumn(f"f{i}_ok", full_match(F.get(F.col("fields"), i), rule))
        checks.append(F.col(f"f{i}_ok"))
    enough = F.coalesce(F.col("n_fields") >= settings.log.required_fields, F.lit(False))
    valid = enough
    for c in checks:
        valid = valid & c
    return df.withColumn("enough_fields", enough).withColumn("is_valid", valid)


PARSED_COLUMNS = (
    "src_ip",
    "ip_number",
    "time_text",
    "slot",
    "hour",
    "day",
    "domain",
    "answers",
    "target_ip",
    "province",
    "pre_status",
)


def parse_lines(
    log: DataFrame,
    settings: JobSettings,
    keep_lookups_only: bool = False,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Split, check and parse every line; the status is final except for the address lookup.

    Keeps the log's columns and adds src_ip, ip_number, time_text, slot, hour, day, domain (null
    if invalid), answers, target_ip, province and `pre_status`: the first of too_few_fields,
    field_N, bad_minute, or null when the line can be looked up. With keep_lookups_only, only
    lines with a null pre_status and a valid domain come out. `carry` limits the output to the
    columns a caller needs, so the scan below reads nothing else.
    """
    df = with_field_checks(with_fields(log, settings), settings)
    f = F.col("fields")
    df = (
        df.withColumn("src_ip", F.get(f, 0))
        .withColumn("time_text", F.get(f, 2))
        .withColumn("answers", F.get(f, 3))
        .withColumn("ip_number", ipv4_number(F.col("src_ip")))
        .withColumn("slot", five_minute_slot(F.col("time_text")))
        .withColumn("hour", hour_text(F.col("time_text")))
        .withColumn("day", day_text(F.col("time_text")))
        .withColumn("domain", clean_domain(F.get(f, 1), settings.domains.pattern, settings.domains.max_length))
        .withColumn("target_ip", first_answer_ip(F.col("answers")))
        .withColumn("province", F.lit(settings.province_code))
    )
    status = F.when(~F.col("enough_fields"), F.lit("too_few_fields"))
    for i in range(len(settings.log.rules)):
        status = status.when(~F.col(f"f{i}_ok"), F.lit(f"field_{i}"))
    status = status.when(F.col("slot").isNull(), F.lit("bad_minute"))
    df = df.withColumn("pre_status", status)
    keep = (F.col("pre_status").isNull() & F.col("domain").isNotNull()) if keep_lookups_only else None
    return fence(df, list(carry) if carry is not None else [*log.columns, *PARSED_COLUMNS], keep)


def _unique(names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(names))


LOOKUP_COLUMNS = ("user_type", "range_start")


def classify_lines(
    log: DataFrame, ranges: ProvinceRanges, settings: JobSettings, columns: Sequence[str] | None = None
) -> DataFrame:
    """Every line with its status: the first reason it cannot be counted, or 'ok'.

    Statuses in order: too_few_fields, field_0..field_3, bad_minute, bad_domain, unknown_ip, ok.
    Lines that reach the lookup carry user_type ('-1' without a range) and range_start. With
    `columns`, only those log and parsed columns are kept next to status and the lookup result.
    """
    carry = None
    if columns is not None:
        wanted = [c for c in columns if c not in LOOKUP_COLUMNS and c != "status"]
        carry = _unique([*wanted, "ip_number", "pre_status", "domain"])
    parsed = parse_lines(log, settings, carry=carry)
    looked = lookup_user_types(
        parsed, F.col("ip_number"), ranges, settings.lookup, eligible=F.col("pre_status").isNull()
    )
    status = (
        F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
        .when(F.col("domain").isNull(), F.lit("bad_domain"))
        .when(F.col("user_type") == "-1", F.lit("unknown_ip"))
        .otherwise(F.lit("ok"))
    )
    return looked.withColumn("status", status)


def ok_lines(
    log: DataFrame,
    ranges: ProvinceRanges,
    settings: JobSettings,
    columns: Sequence[str] = ("slot", "hour", "day", "domain", "target_ip", "user_type", "province"),
) -> DataFrame:
    """The countable lines, one row per message, with the message id and `columns`.

    Invalid lines are dropped before the lookup, and only the wanted columns cross the shuffle
    that removes copies of a message.
    """
    wanted = [c for c in columns if c not in LOOKUP_COLUMNS]
    parsed = parse_lines(log, settings, keep_lookups_only=True, carry=_unique([*MESSAGE_ID, *wanted, "ip_number"]))
    looked = lookup_user_types(parsed, F.col("ip_number"), ranges, settings.lookup)
    usable = looked.where(F.col("user_type") != "-1")
    return distinct_messages(usable.select(*MESSAGE_ID, *columns))


def line_status(log: DataFrame, ranges: ProvinceRanges, settings: JobSettings) -> DataFrame:
    """rejected_lines: one row per message with its raw value and status."""
    classified = classify_lines(log, ranges, settings, columns=(*MESSAGE_ID, "value"))
    return distinct_messages(classified.select(*MESSAGE_ID, "value", "status"))


def write_by_status(statuses: DataFrame, path: str) -> None:
    """Write one-row-per-message statuses with valid and rejected lines apart (folder per status)."""
    statuses.write.mode("overwrite").partitionBy("status").parquet(path)


def read_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Read what write_by_status wrote, in its declared types."""
    schema = "topic string, partition int, offset bigint, value string, status string"
    return spark.read.schema(schema).parquet(path)


def status_counts(statuses: DataFrame) -> DataFrame:
    """Lines per status, from one-row-per-message statuses."""
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("line_count"))


def status_examples(statuses: DataFrame, per_status: int = 5) -> DataFrame:
    """For each status other than 'ok', the lines with the smallest (partition, offset).

    A top-k per status: Spark keeps a partial top-k per input partition before the shuffle, so a
    status holding most lines never lands whole in one task.
    """
    w = Window.partitionBy("status").orderBy("partition", "offset", "topic")
    return (
        statuses.where(F.col("status") != "ok")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= per_status)
        .select("status", "topic", "partition", "offset", "value")
    )
