"""Which names and answers a blocklist covers.

A blocklist has a column `entry` with names, which cover themselves and every name below them, and IPv4
networks such as 198.18.0.0/19. Distinct names and answer lists are looked up, not lines, so a busy name
costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnstally.functions.network import answer_entries, ipv4_number
from dnstally.functions.text import full_match

NETWORK = r"[0-9]{1,3}(\.[0-9]{1,3}){3}/([0-9]|[12][0-9]|3[0-2])"


def strict_ipv4_number(text: Column) -> Column:
    """The number of an address of four numbers from 0 to 255, which may begin with zeros; else null."""
    plain = F.regexp_replace(text, r"(?<![0-9])0+(?=[0-9])", "")
    octet = "(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return F.when(full_match(plain, rf"{octet}(\.{octet}){{3}}"), ipv4_number(plain))


def in_memory(covering: DataFrame) -> DataFrame:
    """The side of a join that a task keeps in memory: distinct names, networks or answer lists.

    The other side, which grows with the log, then passes by without being sorted.
    """
    return covering.hint("shuffle_hash")


def covered_names(names: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The distinct names (column domain) that a listed name covers, with the longest such blocked_name."""
    listed = blocklist.where(~full_match(F.col("entry"), NETWORK)).select(F.lower("entry").alias("blocked_name")).distinct()
    labels = F.size(F.split("domain", r"\."))
    above = F.transform(F.sequence(F.lit(1), labels), lambda n: F.call_function("substring_index", F.col("domain"), F.lit("."), -n))
    asked = names.select("domain").distinct().select("domain", F.explode(above).alias("blocked_name"))
    longest = asked.join(in_memory(listed), "blocked_name").groupBy("domain").agg(F.max(F.length("blocked_name")).alias("length"))
    return longest.select("domain", F.right("domain", F.col("length")).alias("blocked_name"))


def covered_answers(answers: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The distinct answer lists (column answers) with an address in a listed network, with the smallest
    such blocked_network, or the first in text order of several."""
    networks = blocklist.where(full_match(F.col("entry"), NETWORK)).select(
        F.col("entry").alias("blocked_network"), F.substring_index("entry", "/", -1).cast("int").alias("bits")
    )
    first = strict_ipv4_number(F.substring_index("blocked_network", "/", 1))
    number = lambda address, bits: F.call_function("shiftright", address, F.lit(32) - bits)
    networks = networks.select("blocked_network", "bits", number(first, F.col("bits")).alias("block")).distinct()
    sizes = [r["bits"] for r in networks.select("bits").distinct().collect()]  # at most 33 numbers
    asked = (
        answers.select("answers").distinct()
        .select("answers", F.explode(F.array_distinct(answer_entries(F.col("answers")))).alias("entry"))
        .select("answers", strict_ipv4_number(F.col("entry")).alias("address"))
        .where("address IS NOT NULL")
        .select("answers", "address", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("bits"))
        .select("answers", "bits", number(F.col("address"), F.col("bits")).alias("block"))
    )
    smallest = F.min(F.struct((-F.col("bits")).alias("size"), "blocked_network"))["blocked_network"]
    return asked.join(in_memory(networks), ["bits", "block"]).groupBy("answers").agg(smallest.alias("blocked_network"))


def blocked_lines(lines: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The lines (with domain and answers) that a blocklist covers, with blocked_name and blocked_network.

    Null where neither a name nor a network covers that side. Adaptive execution splits the lines of a busy name.
    """
    names, answers = in_memory(covered_names(lines, blocklist)), in_memory(covered_answers(lines, blocklist))
    found = lines.join(names, "domain", "left").join(answers, "answers", "left")
    return found.where("blocked_name IS NOT NULL OR blocked_network IS NOT NULL")
