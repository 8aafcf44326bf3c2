"""Jobs over the IP range table: the snapshot, the province's lookup table, audits, the lookup
itself and reports on how the ranges are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.config import JobSettings
from dnstally.functions.network import ipv4_number
from dnstally.operators import lines as L
from dnstally.operators import ranges as G
from dnstally.operators.range_repair import repair_ranges, unusable_ranges
from dnstally.plans.tables import Tables
from dnstally.session import new_work_dir
from dnstally.sources.log import MESSAGE_ID, distinct_messages
from dnstally.sources.ranges import snapshot


def jdbc_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The whole range table, read once and kept as a snapshot for the run."""
    return snapshot(Tables(spark, folder).ranges())


def province_ranges(spark: SparkSession, folder: str, province: str = "1") -> DataFrame:
    """One province's checked lookup table; fails on a table the lookup cannot use."""
    t = Tables(spark, folder, JobSettings(province=province))
    return t.province.df


def range_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges that are null, inverted, repeated or overlapping an earlier range."""
    return G.audit_ranges(Tables(spark, folder).ranges())


def ip_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """User type of every distinct client address of well-formed lines ('-1' without a range)."""
    t = Tables(spark, folder)
    checked = L.fence(L.with_field_checks(L.with_fields(t.log(), t.settings), t.settings), ["fields", "is_valid"])
    addresses = (
        checked.where(F.col("is_valid"))
        .select(F.get("fields", 0).alias("src_ip"))
        .distinct()
        .withColumn("ip_number", ipv4_number(F.col("src_ip")))
    )
    looked = G.lookup_user_types(addresses, F.col("ip_number"), t.province, t.settings.lookup)
    return looked.select("src_ip", "ip_number", "user_type")


def range_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines and distinct clients per province range, zero for unused ranges."""
    t = Tables(spark, folder)
    lines = L.ok_lines(t.log(), t.province, t.settings, columns=("src_ip", "range_start"))
    return G.range_usage(t.province, lines)


def unknown_ip_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses without a range, grouped into /24 blocks, flagged when another province covers them."""
    t = Tables(spark, folder)
    classified = L.classify_lines(t.log(), t.province, t.settings, columns=(*MESSAGE_ID, "src_ip", "ip_number"))
    unknown = distinct_messages(
        classified.where(F.col("status") == "unknown_ip").select(*MESSAGE_ID, "src_ip", "ip_number")
    )
    return G.unknown_ip_blocks(unknown, t.ranges(), t.settings.province_code, t.settings.lookup)


def range_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent ranges of the same province and user type merged into maximal runs."""
    return G.coalesce_ranges(Tables(spark, folder).ranges())


def range_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Address gaps between each province's ranges."""
    return G.range_gaps(Tables(spark, folder).ranges())


def range_repair(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The range table with overlaps settled by the newest edit, so that the lookup accepts it.

    `<path>/repaired` holds the result, `<path>/set_aside` the unusable rows, each with its fault; the
    path is by default a new work folder.
    """
    ranges = Tables(spark, folder).ranges("updated_at")
    path = path or new_work_dir(spark, "repair")
    unusable_ranges(ranges).write.parquet(f"{path}/set_aside")
    repair_ranges(ranges).write.parquet(f"{path}/repaired")
    return spark.read.parquet(f"{path}/repaired")
