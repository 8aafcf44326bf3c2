"""Column functions for log-line text: control-character trimming, field splitting, full matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with codes 0 to 32 (spaces, tabs, other control characters): the set a
# producer-side trim removes from both ends. Other Unicode spaces are kept.
CONTROL_CHARS = "".join(chr(i) for i in range(33))

# Regex escapes that stand for a single literal character.
_ESCAPED_CHARS = {r"\t": "\t", r"\n": "\n", r"\r": "\r"}


def trim_control(text: Column) -> Column:
    """Remove leading and trailing characters with code 0 to 32."""
    return F.btrim(text, F.lit(CONTROL_CHARS))


def literal_delimiter(delimiter: str) -> str | None:
    """The single character a delimiter regex stands for, or None when it is a real pattern."""
    if delimiter in _ESCAPED_CHARS:
        return _ESCAPED_CHARS[delimiter]
    if len(delimiter) == 2 and delimiter[0] == "\\" and not delimiter[1].isalnum():
        return delimiter[1]
    if len(delimiter) == 1 and delimiter not in ".$|()[]{}^?*+\\":
        return delimiter
    return None


def split_fields(value: Column, delimiter: str = r"\|") -> Column:
    """Split a line at every match of `delimiter`, dropping trailing empty fields.

    Inner and leading empty fields stay. An empty line has one empty field; a line made only of
    delimiters has none; a null line gives null.
    """
    char = literal_delimiter(delimiter)
    if char is not None:
        stripped = F.rtrim(value, F.lit(char))
    else:
        stripped = F.regexp_replace(value, f"(?:{delimiter})+\\z", "")
    return (
        F.when(value.isNull(), F.lit(None).cast("array<string>"))
        .when((value != "") & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter, -1))
    )


def full_match(text: Column, pattern: str) -> Column:
    """True when the whole text matches `pattern` (no trailing newline allowed); false on null."""
    return F.coalesce(text.rlike(f"\\A(?:{pattern})\\z"), F.lit(False))
