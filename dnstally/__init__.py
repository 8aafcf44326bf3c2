"""dnstally: DNS query-log analytics on Spark.

Validates delimited resolver log lines, classifies clients through an IP range table, cleans and
analyses queried names, and keeps five-minute query counts that stay correct under late data and
replays, in batch or as a Structured Streaming job.
"""

from dnstally.config import JobSettings, LogFormat, DomainRules, LookupSettings

__all__ = ["JobSettings", "LogFormat", "DomainRules", "LookupSettings"]
