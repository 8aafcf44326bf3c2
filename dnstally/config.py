"""Settings of the DNS count job.

Everything the job can be configured with is a plain value here, so that a batch run, a stream
and a test can share one description of the log format, the province and the domain rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 54 registrable-domain suffixes the domain analysis knows, in their customary order.
DEFAULT_SUFFIXES: tuple[str, ...] = tuple(
    """
    com cn edu net org biz info gov pro name museum coop aero idv tv co tm lu me cc mobi fm sh la dj
    hu so us hk to tw ly tl in es jp mx vc io am sc cm pw de sg cd fr arpa asia im tel mil jobs travel
    """.split()
)

# The 18 CDN domains whose presence marks a name as served through a CDN.
DEFAULT_CDN_DOMAINS: tuple[str, ...] = tuple(
    """
    akadns.net edgekey.net akamaiedge.net hubspot.net cloudfront.net cdngs.net cdngc.net lxdns.com
    wscdns.com cdn20.com fastcdn.com fwcdn.net fwdns.net cloudcdn.net ccgslb.net chinacache.net
    llnwd.net edgecastcdn.net
    """.split()
)

# Patterns the first four fields of a log line must match in full: client address, queried
# name, query time (yyyyMMddHHmmss) and the ';'-separated answer addresses.
DEFAULT_FIELD_RULES: tuple[str, ...] = (
    r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
    r".+",
    r"[0-9]{14}",
    r"[0-9.;]*",
)

# A cleaned name counts as valid when it matches this in full (ASCII host name with a final
# label of two to four letters) and is at most MAX_DOMAIN_LENGTH characters long.
DEFAULT_DOMAIN_PATTERN = r"[0-9a-z][0-9a-z.-]*\.[a-z]{2,4}"
MAX_DOMAIN_LENGTH = 256

# Province alias: the job accepts '1' as shorthand for its home province.
PROVINCE_ALIASES: dict[str, str] = {"1": "750000"}

# Placeholders stored in the main-domain and level parts of a key when domain analysis is off.
NO_MAIN_DOMAIN = "NULL"
NO_DOMAIN_LEVEL = "3"

# Validation statuses, in the order they are tested; a line gets the first that applies.
STATUSES: tuple[str, ...] = (
    "too_few_fields",
    "field_0",
    "field_1",
    "field_2",
    "field_3",
    "bad_minute",
    "bad_domain",
    "unknown_ip",
    "ok",
)


def resolve_province(code: str | int) -> str:
    """Return the province code the job works with, expanding the '1' alias."""
    text = str(code)
    return PROVINCE_ALIASES.get(text, text)


@dataclass(frozen=True)
class LogFormat:
    """How a log line is cut into fields and which fields must look right."""

    delimiter: str = r"\|"  # a Java regular expression, like the producer's split pattern
    min_fields: int = 4
    rules: tuple[str, ...] = DEFAULT_FIELD_RULES
    topic: str = "dns_raw"

    @property
    def required_fields(self) -> int:
        # A line must carry every field a rule checks, even when the configured minimum is lower.
        return max(self.min_fields, len(self.rules))


@dataclass(frozen=True)
class DomainRules:
    """How queried names are cleaned, validated and analysed."""

    pattern: str = DEFAULT_DOMAIN_PATTERN
    max_length: int = MAX_DOMAIN_LENGTH
    suffixes: tuple[str, ...] = DEFAULT_SUFFIXES
    cdn_domains: tuple[str, ...] = DEFAULT_CDN_DOMAINS


@dataclass(frozen=True)
class LookupSettings:
    """How client addresses are matched to IP ranges.

    Each range is cut into the blocks of 2**bits addresses it touches, so the lookup is an equi
    join on the block number plus a BETWEEN check instead of a nested loop. The range side is
    broadcast only while its exploded size stays under broadcast_max_rows; above that the join is
    shuffled on the block number and adaptive execution splits hot blocks.
    """

    bucket_bits: int | None = None  # None: small blocks for a table of small ranges, see check_ranges
    broadcast_max_rows: int = 1_000_000  # about 50 MB of (start, end, user type, block) rows


@dataclass(frozen=True)
class JobSettings:
    province: str = "1"
    log: LogFormat = field(default_factory=LogFormat)
    domains: DomainRules = field(default_factory=DomainRules)
    lookup: LookupSettings = field(default_factory=LookupSettings)

    @property
    def province_code(self) -> str:
        return resolve_province(self.province)
