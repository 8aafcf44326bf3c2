"""Column functions for the running-totals store's text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PARTS: tuple[str, ...] = (
    "slot",
    "hour",
    "domain",
    "main_domain",
    "domain_level",
    "target_ip",
    "user_type",
    "province",
)


def composite_key(*parts: Column) -> Column:
    """Join key parts with '|'; a null part becomes empty so the part count never changes."""
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def salt_of(key: Column) -> Column:
    """First 8 lowercase hex digits of the MD5 of the key's UTF-8 bytes."""
    return F.substring(F.md5(key), 1, 8)


def salted_row_key(key: Column) -> Column:
    """Prefix a composite key with its salt, spreading writes across store regions."""
    return F.concat(salt_of(key), F.lit("|"), key)


def key_rest(row_key: Column) -> Column:
    """The composite key inside a row key (text after the first '|'); null without a '|'."""
    pos = F.instr(row_key, "|")
    return F.when(pos > 0, F.substr(row_key, pos + 1))


def key_salt(row_key: Column) -> Column:
    """Text before the first '|' of a row key."""
    return F.substring_index(row_key, "|", 1)
