"""Turn a dirty IP range table into one that the province lookup accepts.

Rows that cannot be used are set aside. Where ranges of a province overlap, an address belongs to the
row edited last. Owners only change where some range begins or has just ended, so they are looked up
at those addresses alone.

For the lookup every range is cut into aligned blocks of 2**level addresses, at most two of each size,
and an address asks the one block of each size that it lies in. Levels from WIDE on are asked once for
2**WIDE addresses together, so a block that covers a whole network is not asked by each address in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnstally.operators.scan import with_prior_max
from dnstally.session import snapshot

WIDE = 16


def range_fault() -> Column:
    """Why a row of the range table cannot be used, or null."""
    missing = F.isnull("int_startip") | F.isnull("int_endip") | F.isnull("user_type")
    return (
        F.when(F.isnull("location"), F.lit("no_location"))
        .when(missing, F.lit("null_field"))
        .when(F.col("int_startip") > F.col("int_endip"), F.lit("inverted"))
    )


def unusable_ranges(ranges: DataFrame) -> DataFrame:
    """The rows that a repair sets aside, unchanged, each with its fault."""
    return ranges.withColumn("fault", range_fault()).where(F.col("fault").isNotNull())


def _shifted(number: Column, level: Column) -> Column:
    return F.call_function("shiftright", number, level)


def _cut(level: Column) -> Column:
    """The blocks of one size in a range's cut: those that no block of twice the size can hold."""
    first = -_shifted(-F.col("int_startip"), level)
    after = _shifted(F.col("int_endip") + 1, level)
    left = F.when(first.bitwiseAND(1) == 1, first)
    right = F.when(after.bitwiseAND(1) == 1, after - 1)
    blocks = F.transform(F.array_compact(F.array(left, right)), lambda b: F.struct(level.alias("level"), b.alias("block")))
    return F.when(first < after, blocks).otherwise(F.slice(blocks, 1, 0))


def _owned_blocks(usable: DataFrame) -> DataFrame:
    """For each block that some range was cut into, the owner with the latest edit."""
    owner = F.struct("updated_at", "range_id", "user_type", "int_startip", "int_endip").alias("owner")
    largest = F.floor(F.log2(F.col("int_endip") - F.col("int_startip") + 1)).cast("int") + 1
    cut = F.flatten(F.transform(F.sequence(F.lit(0), F.least(largest, F.lit(62))), _cut))
    blocks = usable.select("location", owner, F.inline(cut))
    return blocks.groupBy("location", "level", "block").agg(F.max("owner").alias("owner"))


def _owners(addresses: DataFrame, blocks: DataFrame, levels: list[int], name: str) -> DataFrame:
    """The latest owner of each (location, at) among blocks of the given levels."""
    asked = addresses.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    found = asked.withColumn("block", _shifted(F.col("at"), F.col("level"))).join(blocks, ["location", "level", "block"])
    return found.groupBy("location", "at").agg(F.max("owner").alias(name))


def repair_ranges(ranges: DataFrame) -> DataFrame:
    """Disjoint ranges (location, int_startip, int_endip, user_type, range_id) that hold exactly the
    addresses of the usable rows.

    An address belongs to the row with the latest updated_at, null being the oldest, then the largest
    range_id. Each row of the result is a maximal run of addresses of one row: an older range that a
    newer one cuts in two gives two, a wholly covered one none. Exact repeats count once. Rows with a
    `range_fault` are left out. The result may be repaired again, which changes nothing.
    """
    if "updated_at" not in ranges.columns:
        ranges = ranges.withColumn("updated_at", F.lit(None).cast("timestamp"))
    usable = ranges.where(range_fault().isNull())
    blocks = snapshot(_owned_blocks(usable))
    levels = [r["level"] for r in blocks.select("level").distinct().collect()]  # at most 63 numbers
    edges = usable.select("location", F.explode(F.array("int_startip", F.col("int_endip") + 1)).alias("at")).distinct()

    chunk = F.shiftleft(F.shiftright("at", WIDE), WIDE)
    near = _owners(edges, blocks, [n for n in levels if n < WIDE], "near")
    far = _owners(edges.select("location", chunk.alias("at")).distinct(), blocks, [n for n in levels if n >= WIDE], "far")
    owned = (
        edges.join(near, ["location", "at"], "left")
        .withColumn("chunk", chunk)
        .join(far.withColumnRenamed("at", "chunk"), ["location", "chunk"], "left")
        .select("location", "at", F.greatest("near", "far").alias("owner"))
    )

    def with_previous(rows: DataFrame) -> DataFrame:
        return with_prior_max(rows, ["location"], ["at"], F.struct("at", "owner"), F.shiftright("at", WIDE), "before")

    # The last edge of a location has no owner, so every run is closed by the next change.
    changes = with_previous(snapshot(owned)).where(~F.col("before.owner").eqNullSafe(F.col("owner"))).drop("before")
    return with_previous(changes).where(F.col("before.owner").isNotNull()).select(
        "location",
        F.col("before.at").alias("int_startip"),
        (F.col("at") - 1).alias("int_endip"),
        "before.owner.user_type",
        "before.owner.range_id",
    )
