"""Domain reports: name cleaning tables, registrable main domains, levels, CDN use, and the
counts rolled up over them.

Domain analysis runs on already aggregated rows (one per distinct name, or per day and name),
so its array work is paid once per group instead of once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstally.config import DomainRules
from dnstally.functions.domains import normalize_domain, validate_domain, with_domain_analysis
from dnstally.operators.lines import fence


def domain_texts(fields: DataFrame) -> DataFrame:
    """Distinct raw names (second field) of non-null lines with at least two fields."""
    return (
        fields.where(F.col("n_fields") >= 2)
        .select(F.get(F.col("fields"), 1).alias("domain_raw"))
        .distinct()
    )


def normalized_domains(raw: DataFrame) -> DataFrame:
    """domain_raw with its normalised form."""
    return raw.select("domain_raw", normalize_domain(F.col("domain_raw")).alias("domain_norm"))


def validated_domains(raw: DataFrame, rules: DomainRules | None = None) -> DataFrame:
    """domain_raw with its cleaned name, null when the normalised name is not a valid host name."""
    rules = rules or DomainRules()
    norm = normalize_domain(F.col("domain_raw"))
    return raw.select("domain_raw", validate_domain(norm, rules.pattern, rules.max_length).alias("domain"))


def analysed_domains(valid: DataFrame, rules: DomainRules | None = None) -> DataFrame:
    """Distinct valid names with main_domain, domain_level and is_cdn."""
    rules = rules or DomainRules()
    names = valid.where(F.col("domain").isNotNull()).select("domain").distinct()
    return with_domain_analysis(names, "domain", rules.suffixes, rules.cdn_domains)


def registrable_domains(per_name: DataFrame, rules: DomainRules | None = None) -> DataFrame:
    """Registrable domains (name) with the sum of n over their names (domain, n); names without one drop out."""
    rules = rules or DomainRules()
    analysed = with_domain_analysis(per_name, "domain", rules.suffixes, rules.cdn_domains)
    # A plain filter would move below the counting and analyse the name of every line, not each name once.
    found = fence(analysed, ["main_domain", "n"], F.col("main_domain").isNotNull())
    return found.groupBy(F.col("main_domain").alias("name")).agg(F.sum("n").alias("n"))


def enriched_counts(counts: DataFrame, rules: DomainRules | None = None) -> DataFrame:
    """Five-minute counts whose keys also carry main domain (the name itself when it has none)
    and level as text ('-1' when none)."""
    rules = rules or DomainRules()
    analysed = with_domain_analysis(counts, "domain", rules.suffixes, rules.cdn_domains)
    return analysed.select(
        "slot",
        "hour",
        "domain",
        F.coalesce(F.col("main_domain"), F.col("domain")).alias("main_domain"),
        F.coalesce(F.col("domain_level").cast("string"), F.lit("-1")).alias("domain_level"),
        "target_ip",
        "user_type",
        "province",
        "day",
        "query_count",
    )


def main_domain_counts(lines: DataFrame, rules: DomainRules | None = None) -> DataFrame:
    """Daily lines per main domain (the name itself when it has none) and distinct names."""
    rules = rules or DomainRules()
    per_name = lines.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("n"))
    analysed = with_domain_analysis(per_name, "domain", rules.suffixes, rules.cdn_domains)
    return (
        analysed.withColumn("main_domain", F.coalesce("main_domain", "domain"))
        .groupBy("day", "main_domain")
        .agg(F.sum("n").alias("query_count"), F.count(F.lit(1)).alias("domain_count"))
    )


def cdn_share(lines: DataFrame, rules: DomainRules | None = None) -> DataFrame:
    """Hourly lines, lines to CDN-served names, and their share."""
    rules = rules or DomainRules()
    per_name = lines.groupBy("hour", "domain").agg(F.count(F.lit(1)).alias("n"))
    analysed = with_domain_analysis(per_name, "domain", rules.suffixes, rules.cdn_domains)
    return (
        analysed.groupBy("hour")
        .agg(
            F.sum("n").alias("query_count"),
            F.coalesce(F.sum(F.when(F.col("is_cdn"), F.col("n"))), F.lit(0)).cast("bigint").alias("cdn_count"),
        )
        .withColumn("cdn_share", F.col("cdn_count") / F.col("query_count"))
    )


def domain_level_histogram(lines: DataFrame, rules: DomainRules | None = None) -> DataFrame:
    """Lines and distinct names per domain level (names without a main domain form the null row)."""
    rules = rules or DomainRules()
    per_name = lines.groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    analysed = with_domain_analysis(per_name, "domain", rules.suffixes, rules.cdn_domains)
    return analysed.groupBy("domain_level").agg(
        F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("domain_count")
    )
