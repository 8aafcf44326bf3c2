"""Access to the job's input tables in one folder (`<folder>/<name>.parquet`)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dnstally.config import JobSettings
from dnstally.operators.ranges import ProvinceRanges, province_ranges
from dnstally.sources.log import read_log
from dnstally.sources.ranges import read_ranges
from dnstally.sources.store import read_cells, read_commits


@dataclass
class Tables:
    """The log, the range table, the totals-store export and the commit history of one folder."""

    spark: SparkSession
    folder: str
    settings: JobSettings = JobSettings()

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def log(self, all_topics: bool = False, spread: bool = True) -> DataFrame:
        """The log; only the job's topic unless all_topics."""
        return read_log(self.spark, self.path("dns_log"), None if all_topics else self.settings.log.topic, spread)

    def ranges(self, *more: str) -> DataFrame:
        return read_ranges(self.spark, self.path("ip_ranges"), *more)

    def cells(self) -> DataFrame:
        return read_cells(self.spark, self.path("total_cells"))

    def commits(self) -> DataFrame:
        return read_commits(self.spark, self.path("offset_commits"))

    @cached_property
    def province(self) -> ProvinceRanges:
        """The job province's checked range snapshot, taken once per Tables object."""
        return province_ranges(self.ranges(), self.settings.province_code, self.settings.lookup)
