"""IP range table jobs: audit, the province's lookup table, the address lookup join, and range
reports (coalesced runs, gaps, usage, unknown blocks).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnstally.config import LookupSettings
from dnstally.functions.network import LARGEST_NUMBER
from dnstally.operators.scan import with_prior_max
from dnstally.session import snapshot as checkpoint_snapshot

# Ranges are cut into blocks of 2**CHUNK_BITS addresses for ordered scans; a block's rows fit one task.
CHUNK_BITS = 16

# Block sizes of the lookup, the smallest first. An address is compared with all ranges that touch its
# block, so small blocks suit dense tables. A size is taken if its blocks stay within BLOCKS_PER_RANGE
# rows for each range; wide ranges need the large one.
BLOCK_SIZES = (8, 12, 16)
BLOCKS_PER_RANGE = 4


def overlapping_rows(usable: DataFrame, group_cols: list[str], bits: int = CHUNK_BITS) -> DataFrame:
    """Rows whose start is at or below the end of an earlier row of the same group, in
    (start, end, user_type) order; `usable` rows have non-null bounds and start <= end.

    The largest earlier end is carried from block to block, so a range of any width is one row.
    """
    order = ["int_startip", "int_endip", "user_type"]
    block = F.shiftright("int_startip", bits)
    scanned = with_prior_max(usable, group_cols, order, F.col("int_endip"), block, "_prior_end")
    return scanned.where(F.col("int_startip") <= F.col("_prior_end")).drop("_prior_end")


def lookup_blocks(bits: int) -> Column:
    """The lookup blocks that a range touches, among those an address number can lie in."""
    low = F.greatest(F.col("int_startip"), F.lit(-LARGEST_NUMBER))
    high = F.least(F.col("int_endip"), F.lit(LARGEST_NUMBER))
    blocks = F.sequence(F.shiftright(low, bits), F.shiftright(high, bits))
    return F.when(low <= high, blocks).otherwise(F.array().cast("array<bigint>"))


def _n_blocks(bits: int) -> Column:
    """The number of lookup blocks of a range."""
    low = F.greatest(F.col("int_startip"), F.lit(-LARGEST_NUMBER))
    high = F.least(F.col("int_endip"), F.lit(LARGEST_NUMBER))
    return F.when(low <= high, F.shiftright(high, bits) - F.shiftright(low, bits) + 1).otherwise(0)


def audit_ranges(ranges: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Ranges the lookup cannot use, with the first finding that applies.

    Within each location (null is a location of its own), rows are ordered by start, end, user
    type and range_id. Findings: 'null_field' (null bound or user type), 'inverted' (start after
    end), 'duplicate' (an earlier row has the same bounds and user type), 'overlap' (start at or
    below the largest end of earlier usable rows). Clean rows are absent.
    """
    base = ranges.select("range_id", "location", "int_startip", "int_endip", "user_type")
    null_field = F.col("int_startip").isNull() | F.col("int_endip").isNull() | F.col("user_type").isNull()
    flagged = base.withColumn(
        "_pre",
        F.when(null_field, F.lit("null_field")).when(F.col("int_startip") > F.col("int_endip"), F.lit("inverted")),
    )
    triple = ["location", "int_startip", "int_endip", "user_type"]
    # One row per distinct usable range, with the first range_id holding it. Copies collapse in a
    # partially aggregated group-by, so a range repeated many times costs no hot task.
    distinct = (
        flagged.where(F.col("_pre").isNull())
        .groupBy(*triple)
        .agg(F.min("range_id").alias("_first_id"))
    )
    overlaps = overlapping_rows(distinct, ["location"], chunk_bits).select(
        *[F.col(c).alias(f"_o_{c}") for c in triple], F.lit(True).alias("_overlap")
    )
    on = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in triple]
    right = distinct.join(overlaps, on, "left").select(
        *[F.col(c).alias(f"_d_{c}") for c in triple],
        "_first_id",
        F.coalesce("_overlap", F.lit(False)).alias("_overlap"),
    )
    cond = F.lit(True)
    for c in triple:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_d_{c}"))
    joined = flagged.join(right, cond, "left")
    finding = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("range_id") != F.col("_first_id"), F.lit("duplicate"))
        .when(F.col("_overlap"), F.lit("overlap"))
    )
    return (
        joined.withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .select("range_id", "location", "int_startip", "int_endip", "user_type", "finding")
    )


class RangeTableError(ValueError):
    """The province's range table cannot be used for the lookup."""


@dataclass(frozen=True)
class ProvinceRanges:
    """A checked, snapshotted range table of one province."""

    df: DataFrame  # int_startip, int_endip, user_type; disjoint, no nulls, start <= end
    rows: int
    block_bits: int  # lookup blocks have 2**block_bits addresses
    bucket_rows: int  # rows after cutting each range into lookup blocks
    province: str


def select_province(ranges: DataFrame, province: str) -> DataFrame:
    """One province's ranges (int_startip, int_endip, user_type), exact repeats collapsed."""
    target = F.lit(int(province)) if province.isdigit() else F.lit(None).cast("int")
    return (
        ranges.where(F.col("location") == target)
        .select("int_startip", "int_endip", "user_type")
        .dropDuplicates()
    )


def province_ranges(
    ranges: DataFrame,
    province: str,
    lookup: LookupSettings | None = None,
    snapshot: bool = True,
    chunk_bits: int = CHUNK_BITS,
) -> ProvinceRanges:
    """Select one province's ranges for the lookup, refusing a table the lookup cannot use.

    Rows equal in bounds and user type collapse to one. A null bound or user type, an inverted
    range, or two ranges that overlap (both ends inclusive) raise RangeTableError naming the
    problem. The result is snapshotted once (a reliable checkpoint), so the check and every later
    use see the same rows.
    """
    selected = select_province(ranges, province)
    if snapshot:
        selected = checkpoint_snapshot(selected)
    return check_ranges(selected, province, lookup, chunk_bits)


def check_ranges(
    selected: DataFrame, province: str, lookup: LookupSettings | None = None, chunk_bits: int = CHUNK_BITS
) -> ProvinceRanges:
    """Check one province's selected ranges and choose their lookup blocks, in one action."""
    lookup = lookup or LookupSettings()
    sizes = BLOCK_SIZES if lookup.bucket_bits is None else (lookup.bucket_bits,)
    null_field = F.col("int_startip").isNull() | F.col("int_endip").isNull() | F.col("user_type").isNull()
    inverted = F.col("int_startip") > F.col("int_endip")
    marked = selected.withColumn("_problem", F.when(null_field, "null_field").when(inverted, "inverted"))
    usable = marked.where(F.col("_problem").isNull()).drop("_problem")
    overlaps = overlapping_rows(usable, [], chunk_bits)
    blocks = F.array(*[_n_blocks(bits) for bits in sizes]).cast("array<bigint>")
    facts = marked.select(
        "_problem", F.when(F.col("_problem").isNull(), blocks).alias("_blocks"), F.lit(False).alias("_overlap")
    ).unionByName(
        overlaps.select(F.lit(None).cast("string").alias("_problem"), F.lit(None).cast("array<bigint>").alias("_blocks"),
                        F.lit(True).alias("_overlap"))
    )
    stats = facts.agg(
        F.count(F.when(~F.col("_overlap"), 1)).alias("rows"),
        F.array(*[F.sum(F.col("_blocks")[i]) for i in range(len(sizes))]).alias("blocks"),
        F.count(F.when(F.col("_problem") == "null_field", 1)).alias("null_field"),
        F.count(F.when(F.col("_problem") == "inverted", 1)).alias("inverted"),
        F.count(F.when(F.col("_overlap"), 1)).alias("overlap"),
    ).first()
    bad = {k: stats[k] for k in ("null_field", "inverted", "overlap")}
    if any(bad.values()):
        examples = (
            marked.where(F.col("_problem").isNotNull())
            .select("int_startip", "int_endip", "user_type", F.col("_problem").alias("problem"))
            .unionByName(overlaps.select("int_startip", "int_endip", "user_type", F.lit("overlap").alias("problem")))
            .limit(5)
            .collect()
        )
        found = ", ".join(f"{n} {k}" for k, n in bad.items() if n)
        detail = "; ".join(
            f"{r['problem']} [{r['int_startip']}, {r['int_endip']}] {r['user_type']!r}" for r in examples
        )
        raise RangeTableError(f"range table of province {province} has unusable ranges ({found}), e.g. {detail}")
    found = [(bits, int(blocks or 0)) for bits, blocks in zip(sizes, stats["blocks"])]
    bits, blocks = next((f for f in found if f[1] <= BLOCKS_PER_RANGE * stats["rows"]), found[-1])
    return ProvinceRanges(selected, int(stats["rows"]), bits, blocks, province)


def lookup_user_types(
    df: DataFrame,
    ip: Column,
    ranges: ProvinceRanges,
    lookup: LookupSettings | None = None,
    eligible: Column | None = None,
) -> DataFrame:
    """Add user_type ('-1' when no range holds the address) and range_start of the match.

    Equi join on the address's lookup block plus a BETWEEN check, both ends inclusive. Ranges are
    disjoint, so every input row comes out once. The range side is broadcast only when its
    exploded size is under the configured bound; otherwise both sides shuffle on the block.
    Rows where `eligible` is false are kept without a lookup.
    """
    lookup = lookup or LookupSettings()
    bits = ranges.block_bits
    blocks = ranges.df.select(
        F.col("int_startip").alias("_r_start"),
        F.col("int_endip").alias("_r_end"),
        F.col("user_type").alias("_r_type"),
        F.explode(lookup_blocks(bits)).alias("_r_block"),
    )
    if ranges.bucket_rows <= lookup.broadcast_max_rows:
        blocks = F.broadcast(blocks)
    ok = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    # Rows that need no lookup get a spread-out dummy block so they never pile into one reducer
    # when the join is shuffled; the eligibility test in the condition keeps them unmatched.
    dummy = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(4096))
    probe = df.withColumn("_ok", ok).withColumn(
        "_block", F.when(F.col("_ok") & ip.isNotNull(), F.shiftright(ip, bits)).otherwise(dummy)
    )
    cond = (
        (F.col("_block") == F.col("_r_block"))
        & F.col("_ok")
        & (ip >= F.col("_r_start"))
        & (ip <= F.col("_r_end"))
    )
    joined = probe.join(blocks, cond, "left")
    return joined.withColumn("user_type", F.coalesce(F.col("_r_type"), F.lit("-1"))).withColumn(
        "range_start", F.col("_r_start")
    ).drop("_ok", "_block", "_r_start", "_r_end", "_r_type", "_r_block")


def coalesce_ranges(ranges: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Merge adjacent ranges of the same location and user type into maximal runs.

    Usable rows only (non-null location, bounds and user type, start <= end), exact repeats once.
    In (start, end) order a row continues the run of the row right before it when the user type is
    the same and its start is that row's end + 1; overlapping rows never join a run.
    """
    usable = (
        ranges.where(
            F.col("location").isNotNull()
            & F.col("int_startip").isNotNull()
            & F.col("int_endip").isNotNull()
            & F.col("user_type").isNotNull()
            & (F.col("int_startip") <= F.col("int_endip"))
        )
        .select("location", "int_startip", "int_endip", "user_type")
        .dropDuplicates()
    )
    order = ["int_startip", "int_endip", "user_type"]
    chunk = F.shiftright("int_startip", chunk_bits)
    me = F.struct("int_startip", "int_endip", "user_type")
    # The row right before in the order is the largest of all earlier rows' sort keys.
    with_prev = with_prior_max(usable, ["location"], order, me, chunk, "_prev")
    prev = F.col("_prev")
    starts_run = (
        prev.isNull()
        | (prev["user_type"] != F.col("user_type"))
        | (F.col("int_startip") != prev["int_endip"] + 1)
    )
    flagged = with_prev.withColumn("_run_start", F.when(starts_run, me))
    # Each row belongs to the latest run start at or before it.
    with_run = with_prior_max(flagged, ["location"], order, F.col("_run_start"), chunk, "_prior_run")
    run = F.coalesce(F.col("_run_start"), F.col("_prior_run"))
    return (
        with_run.withColumn("_run", run)
        .groupBy("location", "_run")
        .agg(F.max("int_endip").alias("int_endip"), F.count(F.lit(1)).alias("range_count"))
        .select("location", "_run.int_startip", "int_endip", "_run.user_type", "range_count")
    )


def range_gaps(ranges: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Address gaps between each location's ranges, from its lowest start to its highest end.

    Usable rows only (non-null location and bounds, start <= end). A gap lies before a row whose
    start exceeds the largest end of all earlier rows by more than one.
    """
    usable = ranges.where(
        F.col("location").isNotNull()
        & F.col("int_startip").isNotNull()
        & F.col("int_endip").isNotNull()
        & (F.col("int_startip") <= F.col("int_endip"))
    ).select("location", "int_startip", "int_endip")
    scanned = with_prior_max(
        usable,
        ["location"],
        ["int_startip", "int_endip"],
        F.col("int_endip"),
        F.shiftright("int_startip", chunk_bits),
        "_prior_end",
    )
    return (
        scanned.where(F.col("int_startip") > F.col("_prior_end") + 1)
        .select(
            "location",
            (F.col("_prior_end") + 1).alias("gap_start"),
            (F.col("int_startip") - 1).alias("gap_end"),
        )
        .withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)
    )


def range_usage(ranges: ProvinceRanges, lines: DataFrame) -> DataFrame:
    """Lines and distinct client addresses per province range, zero for unused ranges.

    `lines` are valid lines (one per message) with the range_start of their lookup match.
    """
    usage = lines.groupBy("range_start").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("src_ip").alias("client_count")
    )
    joined = ranges.df.join(usage, ranges.df["int_startip"] == usage["range_start"], "left")
    return joined.select(
        "int_startip",
        "int_endip",
        "user_type",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("client_count", F.lit(0)).cast("bigint").alias("client_count"),
    )


def points_in_ranges(
    points: DataFrame, point_col: str, ranges: DataFrame, lookup: LookupSettings | None = None
) -> DataFrame:
    """The rows of `points` whose `point_col` lies in at least one range (both ends inclusive).

    `ranges` may overlap. A semi join on the point's lookup block plus a BETWEEN check; the range
    side is broadcast only below the configured exploded size.
    """
    lookup = lookup or LookupSettings()
    bits = lookup.bucket_bits or BLOCK_SIZES[-1]
    usable = ranges.where(
        F.col("int_startip").isNotNull() & F.col("int_endip").isNotNull() & (F.col("int_startip") <= F.col("int_endip"))
    )
    blocks = usable.select(
        F.col("int_startip").alias("_r_start"),
        F.col("int_endip").alias("_r_end"),
        F.explode(lookup_blocks(bits)).alias("_r_block"),
    )
    size = usable.agg(F.sum(F.size(lookup_blocks(bits)))).first()[0] or 0
    if size <= lookup.broadcast_max_rows:
        blocks = F.broadcast(blocks)
    p = F.col(point_col)
    probe = points.withColumn("_block", F.shiftright(p, bits))
    cond = (F.col("_block") == F.col("_r_block")) & (p >= F.col("_r_start")) & (p <= F.col("_r_end"))
    return probe.join(blocks, cond, "left_semi").drop("_block")


def unknown_ip_blocks(
    unknown: DataFrame, ranges: DataFrame, province: str, lookup: LookupSettings | None = None
) -> DataFrame:
    """Group addresses that match no range into /24 blocks.

    `unknown` are unknown_ip lines (one per message) with ip_number and src_ip. Per block of 256
    addresses: lines, distinct address texts, and whether a usable range of another (non-null)
    province contains the block's first address.
    """
    blocks = (
        unknown.where(F.col("ip_number") >= 0)
        .withColumn("block_start", F.shiftleft(F.shiftright("ip_number", 8), 8))
        .groupBy("block_start")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("src_ip").alias("client_count"))
    )
    target = int(province) if province.isdigit() else None
    others = ranges.where(F.col("location").isNotNull())
    if target is not None:
        others = others.where(F.col("location") != target)
    inside = points_in_ranges(blocks.select("block_start"), "block_start", others, lookup).withColumn(
        "_in", F.lit(True)
    )
    return blocks.join(inside, "block_start", "left").select(
        "block_start",
        "line_count",
        "client_count",
        F.coalesce("_in", F.lit(False)).alias("in_other_province"),
    )
