"""Column functions and a DataFrame transform for queried names.

Cleaning and validation are plain string expressions. The registrable-domain analysis works on
the label array with Spark's higher-order array functions, so it stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnstally.config import DEFAULT_CDN_DOMAINS, DEFAULT_DOMAIN_PATTERN, DEFAULT_SUFFIXES, MAX_DOMAIN_LENGTH
from dnstally.functions.text import full_match, trim_control


def normalize_domain(raw: Column) -> Column:
    """Trim control characters, lower the case and strip one final '.' or '?'; '' gives null."""
    lowered = F.lower(trim_control(raw))
    last = F.substring(lowered, -1, 1)
    cleaned = F.when(last.isin(".", "?"), F.substr(lowered, F.lit(1), F.length(lowered) - 1)).otherwise(lowered)
    return F.when(cleaned != "", cleaned)


def validate_domain(
    name: Column, pattern: str = DEFAULT_DOMAIN_PATTERN, max_length: int = MAX_DOMAIN_LENGTH
) -> Column:
    """The name if it is at most `max_length` characters and matches `pattern` in full, else null."""
    return F.when((F.length(name) <= max_length) & full_match(name, pattern), name)


def clean_domain(
    raw: Column, pattern: str = DEFAULT_DOMAIN_PATTERN, max_length: int = MAX_DOMAIN_LENGTH
) -> Column:
    """normalize_domain followed by validate_domain."""
    return validate_domain(normalize_domain(raw), pattern, max_length)


def _string_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def with_domain_analysis(
    df: DataFrame,
    domain_col: str = "domain",
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    cdn_domains: Sequence[str] = DEFAULT_CDN_DOMAINS,
) -> DataFrame:
    """Add main_domain, domain_level and is_cdn for the names in `domain_col`.

    Labels L1..Ln are the name split at '.'; P holds the positions above 1 whose label is a known
    suffix. With P empty all three results are null. With k = min(P), if labels k-1..n contain a
    CDN domain as whole consecutive labels, the main domain is labels k-1..k (k-1..k+1 when k+1 is
    also a suffix position) and is_cdn is true. Otherwise, with e = max(P), it runs from e-1 (e-2
    when e-1 is a suffix position) to the end of the name. The level is its first position.
    """
    labels = F.split(F.col(domain_col), r"\.", -1)
    n = F.size(labels)
    known = _string_array(suffixes)
    cdns = _string_array(cdn_domains)
    candidates = F.when(n >= 2, F.sequence(F.lit(2), n)).otherwise(F.array().cast("array<int>"))
    staged = (
        df.withColumn("_labels", labels)
        .withColumn("_n", n)
        .withColumn(
            "_p",
            F.filter(candidates, lambda i: F.array_contains(known, F.element_at(F.col("_labels"), i))),
        )
        .withColumn("_k", F.array_min("_p"))
        .withColumn("_e", F.array_max("_p"))
    )
    k, e, p, lab, size = F.col("_k"), F.col("_e"), F.col("_p"), F.col("_labels"), F.col("_n")
    tail = F.concat(F.lit("."), F.array_join(F.slice(lab, k - 1, size - k + 2), "."), F.lit("."))
    is_cdn = F.exists(cdns, lambda c: tail.contains(F.concat(F.lit("."), c, F.lit("."))))
    staged = staged.withColumn("_cdn", F.when(k.isNotNull(), is_cdn))
    cdn = F.col("_cdn")
    start = F.when(cdn, k - 1).when(F.array_contains(p, e - 1), e - 2).otherwise(e - 1)
    end = F.when(cdn, F.when(F.array_contains(p, k + 1), k + 1).otherwise(k)).otherwise(size)
    staged = staged.withColumn("_start", start).withColumn("_end", end)
    s = F.col("_start")
    return staged.withColumn(
        "main_domain", F.when(k.isNotNull(), F.array_join(F.slice(lab, s, F.col("_end") - s + 1), "."))
    ).withColumn("domain_level", s.cast("int")).withColumn("is_cdn", cdn).drop(
        "_labels", "_n", "_p", "_k", "_e", "_cdn", "_start", "_end"
    )
