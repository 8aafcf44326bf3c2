"""Jobs over single log-line fields: splitting, checks, and the per-field conversion tables.

The conversion tables (addresses to numbers, answer lists to first answers, times to slots,
hours and days, raw names to cleaned names) list each distinct field text once, across all
topics, so they show exactly how every text the log carries is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.config import JobSettings
from dnstally.functions.network import first_answer_ip as first_answer
from dnstally.functions.network import ipv4_number
from dnstally.functions.times import day_text, five_minute_slot, hour_text
from dnstally.operators import domains as D
from dnstally.operators import lines as L
from dnstally.plans.tables import Tables
from dnstally.sources.log import MESSAGE_ID, distinct_messages


def _messages(t: Tables) -> DataFrame:
    """The job topic's messages, once each, with their split fields."""
    msgs = distinct_messages(t.log().select(*MESSAGE_ID, "value"))
    return L.fence(L.with_fields(msgs, t.settings))


def _checked_lines(t: Tables) -> DataFrame:
    """The job topic's lines with their checks, copies included; make the narrow result distinct."""
    columns = [*MESSAGE_ID, "n_fields", *[f"f{i}_ok" for i in range(len(t.settings.log.rules))], "is_valid"]
    return L.fence(L.with_field_checks(L.with_fields(t.log(), t.settings), t.settings), columns)


def _all_fields(t: Tables) -> DataFrame:
    """Split fields of every non-null line of every topic (not deduplicated: the tables list
    distinct texts)."""
    lines = t.log(all_topics=True).where(F.col("value").isNotNull()).select("value")
    return L.fence(L.with_fields(lines, t.settings))


def _field_texts(t: Tables, index: int, min_fields: int, name: str) -> DataFrame:
    fields = _all_fields(t)
    return fields.where(F.col("n_fields") >= min_fields).select(F.get("fields", index).alias(name)).distinct()


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of the topic split into fields the way the job counts them."""
    t = Tables(spark, folder)
    return _messages(t).where(F.col("value").isNotNull()).select(*MESSAGE_ID, "fields", "n_fields")


def check_field_count(spark: SparkSession, folder: str, min_fields: int = 4) -> DataFrame:
    """Whether each line has at least `min_fields` fields (false for a null line)."""
    t = Tables(spark, folder)
    enough = F.coalesce(F.col("n_fields") >= min_fields, F.lit(False))
    return distinct_messages(_checked_lines(t).select(*MESSAGE_ID, "n_fields", enough.alias("enough_fields")))


def check_field_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-field rule checks of the first four fields of lines with enough fields."""
    t = Tables(spark, folder)
    return distinct_messages(_checked_lines(t).where(F.col("n_fields") >= t.settings.log.required_fields).drop("n_fields"))


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that pass the field-count and field-pattern checks, raw value unchanged."""
    t = Tables(spark, folder)
    checked = L.with_field_checks(_messages(t), t.settings)
    return checked.where(F.col("is_valid")).select(*MESSAGE_ID, "value")


def tag_province(spark: SparkSession, folder: str, province: str = "1") -> DataFrame:
    """The job's province code on every line with enough fields ('1' means 750000)."""
    t = Tables(spark, folder, JobSettings(province=province))
    enough = _checked_lines(t).where(F.col("n_fields") >= t.settings.log.required_fields)
    return distinct_messages(enough.select(*MESSAGE_ID)).withColumn("province", F.lit(t.settings.province_code))


def ipv4_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct client-address text with its lenient numeric value."""
    texts = _field_texts(Tables(spark, folder), 0, 1, "src_ip")
    return texts.select("src_ip", ipv4_number(F.col("src_ip")).alias("ip_number"))


def first_answer_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct answer-list text with its first answer ('-1' for none)."""
    texts = _field_texts(Tables(spark, folder), 3, 4, "answers")
    return texts.select("answers", first_answer(F.col("answers")).alias("target_ip"))


def five_minute_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct time text with its five-minute slot ('01'-'12', null when the minute is bad)."""
    texts = _field_texts(Tables(spark, folder), 2, 3, "time_text")
    return texts.select("time_text", five_minute_slot(F.col("time_text")).alias("slot"))


def hour_and_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct time text with the hour and day cut from it."""
    texts = _field_texts(Tables(spark, folder), 2, 3, "time_text")
    return texts.select(
        "time_text", hour_text(F.col("time_text")).alias("hour"), day_text(F.col("time_text")).alias("day")
    )


def _raw_domains(t: Tables) -> DataFrame:
    return D.domain_texts(_all_fields(t))


def normalize_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw name with its normalised form."""
    return D.normalized_domains(_raw_domains(Tables(spark, folder)))


def validate_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw name with its cleaned, validated form (null when invalid)."""
    t = Tables(spark, folder)
    return D.validated_domains(_raw_domains(t), t.settings.domains)


def analysed_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct valid name with main domain, level and CDN flag."""
    t = Tables(spark, folder)
    return D.analysed_domains(D.validated_domains(_raw_domains(t), t.settings.domains), t.settings.domains)


def main_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Registrable main domain of every distinct valid name (null when none is found)."""
    return analysed_domains(spark, folder).select("domain", "main_domain")


def domain_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Level of every distinct valid name: position of its main domain's first label."""
    return analysed_domains(spark, folder).select("domain", "domain_level")


def cdn_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every distinct valid name is served through a listed CDN domain."""
    return analysed_domains(spark, folder).select("domain", "is_cdn")
