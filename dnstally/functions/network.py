"""Column functions for client and answer addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnstally.functions.text import full_match, trim_control

_OCTET_WEIGHTS = (16777216, 65536, 256, 1)

# Largest number that ipv4_number can return; the smallest is its negative.
LARGEST_NUMBER = 2**32 - 1


def _octet(parts: Column, index: int) -> Column:
    # An octet is an optional sign and ASCII digits that fit a 32-bit integer; its value wraps
    # modulo 256 keeping the sign. Anything else (spaces, letters, empty, missing, too large)
    # counts 0.
    part = F.get(parts, index)
    digits = F.when(part.rlike(r"\A[+-]?[0-9]+\z"), part)
    return F.coalesce(digits.try_cast("int") % 256, F.lit(0)).cast("bigint")


# A dotted quad of one- to three-digit octets: the usual form, converted without per-octet checks.
DOTTED_QUAD = r"[0-9]{1,3}(\.[0-9]{1,3}){3}"


def ipv4_number(text: Column) -> Column:
    """Dotted IPv4 text to a number, leniently and without failing.

    Missing octets count 0, a fifth and later octets are ignored, and empty text gives -1.
    """
    parts = F.split(text, r"\.", 5)
    lenient = sum(
        (_octet(parts, i) * F.lit(w).cast("bigint") for i, w in enumerate(_OCTET_WEIGHTS)),
        F.lit(0).cast("bigint"),
    )
    quad = sum(
        ((F.get(parts, i).cast("int") % 256).cast("bigint") * F.lit(w).cast("bigint") for i, w in enumerate(_OCTET_WEIGHTS)),
        F.lit(0).cast("bigint"),
    )
    return (
        F.when(text == "", F.lit(-1).cast("bigint"))
        .when(full_match(text, DOTTED_QUAD), quad)
        .otherwise(lenient)
    )


def first_answer_ip(answers: Column) -> Column:
    """First address of a ';'-separated answer list, '-1' when there is none.

    Text without ';' is returned unchanged; otherwise it is trimmed of control characters first,
    and the part before the first ';' is returned even when it is empty.
    """
    trimmed = trim_control(answers)
    return (
        F.when(answers == "", F.lit("-1"))
        .when(~answers.contains(";"), answers)
        .when(F.btrim(trimmed, F.lit(";")) == "", F.lit("-1"))
        .otherwise(F.substring_index(trimmed, ";", 1))
    )


def answer_entries(answers: Column) -> Column:
    """All entries of an answer list: split at ';', each trimmed, empty entries dropped."""
    return F.filter(F.transform(F.split(answers, ";", -1), trim_control), lambda e: e != "")
