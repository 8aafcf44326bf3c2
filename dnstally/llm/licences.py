"""Recognise licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the name in the
copyright line. The canonical form drops those differences, so that equal licences have equal
digests, and a hash join with the known digests finds them. Documents are looked up whole, and each
of their lines as a text of its own, since a notice often stands in a line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence, after case and punctuation are gone.
EQUIVALENT = (
    (r"\blicence(s|d)?\b", "license$1"),
    (r"\bsub license", "sublicense"),
    (r"\b(version|ver|v) ?(?=[0-9])", "version "),
    (r"\bnon commercial\b", "noncommercial"),
    (r"\bcreative commons\b", "cc"),
    (r"\bgnu (general public license|gpl)\b", "gpl"),
    (r"\bwhilst\b", "while"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\b(copyright holder|copyright owner|author)s?\b", "copyright holder"),
    (r"\b(is|are|has been) (licensed|released|distributed|provided) under\b", "licensed under"),
    (r"\b(released|distributed|available|provided) under\b", "licensed under"),
    (r"\bthis (work|software|file|project|program|code|document) (?=licensed under)", ""),
    (r"\bunder the terms of the\b", "under the"),
    (r"\bneither the names? of .{1,100}? nor\b", "neither the name of the copyright holder nor"),
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

RIGHTS_NOTICE = "All rights reserved."

# Licence identifiers with their usual notices. Callers add more as a table of their own.
NOTICES = (
    ("LicenseRef-All-Rights-Reserved", RIGHTS_NOTICE),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

# Headings that short licences are shipped with, above the copyright line.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License", "The BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License", "The BSD License"),
}

# Where the terms of long licences begin, after the heading, and the last words before an appendix that some copies lack.
TERMS = {
    "Apache-2.0": ("TERMS AND CONDITIONS FOR USE", "END OF TERMS AND CONDITIONS"),
    "GPL-2.0": ("Everyone is permitted", "END OF TERMS AND CONDITIONS"),
    "GPL-3.0": ("Everyone is permitted", "END OF TERMS AND CONDITIONS"),
    "LGPL-2.1": ("Everyone is permitted", "END OF TERMS AND CONDITIONS"),
    "LGPL-3.0": ("Everyone is permitted", None),
    "MPL-2.0": ("1. Definitions", None),
    "CC0-1.0": ("Statement of Purpose", None),
    "Unlicense": ("This is free", "OTHER DEALINGS IN THE SOFTWARE."),
}

LICENCE_FILES = Path(__file__).parent / "licence_texts"


# What editions of one text differ in: the publisher's address, and names and links in the appendix.
ADDRESS = r"51 Franklin Street, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
EDITIONS = (
    (),
    ((r"Lesser(?=\s+General\s+Public\s+License\s+instead)", "Library"),),
    ((r"Lesser(?=\s+General\s+Public\s+License\s+instead)", "Library"), (ADDRESS, "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")),
    ((ADDRESS, "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),),
    ((r"write\s+to\s+the\s+Free\s+Software\s+Foundation,\s+Inc\.,\s+" + ADDRESS, "see <https://www.gnu.org/licenses/>"), (ADDRESS, "<https://fsf.org/>")),
    ((r"licenses/why-not-lgpl", "philosophy/why-not-lgpl"),),
)


def full_texts() -> Iterator[tuple[str, str]]:
    """Licence identifiers and whole licence texts, in the forms in which they are shipped."""
    for licence, headings in HEADINGS.items():
        terms = {"MIT": MIT, "ISC": ISC}.get(licence) or (LICENCE_FILES / f"{licence}.txt").read_text()
        for body in {terms, re.sub(r"(?m)^[1-4]\. ", "", terms)}:
            for heading in ("", *headings):
                for rights in ("", RIGHTS_NOTICE):
                    yield licence, f"{heading}\n{rights}\n{body}"
    for licence, (first, last) in TERMS.items():
        forms = set()
        for edition in EDITIONS:
            text = (LICENCE_FILES / f"{licence}.txt").read_text()
            for words, others in edition:
                text = re.sub(words, others, text)
            begin, end = text.index(first), text.index(last) + len(last) if last else len(text)
            for form in (text, text[begin:], text[:end], text[begin:end]):
                forms |= {form.replace("https:", "http:"), form.replace("http:", "https:")}
        yield from ((licence, form) for form in sorted(forms))


# Every spelling above has one of these, so other texts need not be searched for them.
HAS_SPELLING = r"licen[cs]|\bv(er|ersion)? ?[0-9]|commerc|commons|whilst|merchantib|\bauthor|copyright|[de] under\b|\bunder the terms"

# A copyright line, without the rights notice that may end it.
COPYRIGHT_LINE = (
    r"(?im)^(?:[/*#;-]|[^\S\n])*+(?:copyright\s*(?:\(c\)|©|\[|<)|(?:copyright\b|\(c\)|©)(?=[^\n]*\d{4}))[^\n]*?(?=\ball rights reserved\b|$)"
)


def text_digests(rows: DataFrame, key: str) -> DataFrame:
    """key, whole and digest: that of each text's canonical form (whole) and those of its lines'.

    The form has no copyright lines, case, punctuation or differences of spelling.
    """
    bare = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), COPYRIGHT_LINE, " "))
    plain = rows.select(key, F.regexp_replace(bare, r"[^\p{L}\p{N}\n]+", " ").alias("_plain"))
    plain = plain.withColumn("_varies", F.rlike("_plain", F.lit(HAS_SPELLING)))
    lines = F.transform(F.split("_plain", r"\n"), lambda line: F.struct(line.alias("form"), F.lit(False).alias("whole")))
    whole = F.struct(F.regexp_replace("_plain", r"\s+", " ").alias("form"), F.lit(True).alias("whole"))
    parts = plain.select(key, "_varies", F.explode_outer(F.concat(F.array(whole), lines)).alias("_part"))
    spelled = F.col("_part.form")
    for pattern, spelling in EQUIVALENT:
        spelled = F.regexp_replace(spelled, pattern, spelling)
    form = F.btrim(F.when(F.col("_varies"), F.regexp_replace(spelled, " +", " ")).otherwise(F.col("_part.form")))
    # An outer explode and a digest that is never null keep Spark from computing all this once more in a filter.
    return parts.select(key, "_part.whole", F.coalesce(F.sha2(form, 256), F.lit("")).alias("digest"))


def known_digests(licences: DataFrame) -> DataFrame:
    """digest and the licence identifiers of each canonical text in a table of licence, text."""
    texts = licences.where(F.col("licence").isNotNull() & F.rlike("text", F.lit(r"[\p{L}\p{N}]")))
    whole = text_digests(texts, "licence").where("whole")
    return whole.groupBy("digest").agg(F.array_sort(F.collect_set("licence")).alias("names"))


def bundled_licences(spark: SparkSession) -> DataFrame:
    """licence and text: the usual notices and the whole texts."""
    return spark.createDataFrame([*NOTICES, *full_texts()], "licence string, text string")


def find_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """The licences of each document: one row per row of `documents`.

    Columns: doc_id; licences, the identifiers found, sorted; whole_text, whether the document as a
    whole is a licence text; the notices in such a text are not listed. Null and empty texts have none. Rows that repeat a doc_id each get what
    all rows of that id have. Other columns are ignored.
    """
    found = (
        text_digests(documents, "doc_id")
        .join(known_digests(licences), "digest")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set("names").alias("_any"), F.collect_set(F.when(F.col("whole"), F.col("names"))).alias("_own"), F.max("whole").alias("_whole"))
        .select("_id", "_whole", F.array_sort(F.array_distinct(F.flatten(F.when(F.col("_whole"), F.col("_own")).otherwise(F.col("_any"))))).alias("_names"))
    )
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        F.coalesce("_names", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("_whole", F.lit(False)).alias("whole_text"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents of a folder are or state."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"), bundled_licences(spark))
