"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant reads the input tables as views named after them (dns_log, ip_ranges, total_cells,
offset_commits) and computes the same rows as the job of the same name, by a plain relational
route: a BETWEEN join instead of the block join, full-table windows instead of chunked scans.
The tests run them against the Spark jobs. They assume the default settings: province 750000,
topic 'dns_raw', '|' as delimiter and the default field rules, domain pattern and lists.
"""

from __future__ import annotations

from dnstally.config import DEFAULT_CDN_DOMAINS, DEFAULT_SUFFIXES

_SUFFIX_LIST = "[" + ", ".join(f"'{x}'" for x in DEFAULT_SUFFIXES) + "]"
_CDN_LIST = "[" + ", ".join(f"'{x}'" for x in DEFAULT_CDN_DOMAINS) + "]"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _octet(x: str, i: int) -> str:
    part = f"split_part({x}, '.', {i})"
    return (
        f"coalesce(try_cast(CASE WHEN regexp_full_match({part}, '[+-]?[0-9]+') THEN {part} END AS INTEGER)"
        f" % 256, 0)::BIGINT"
    )


def _ip_number(x: str) -> str:
    terms = " + ".join(f"{_octet(x, i + 1)} * {w}" for i, w in enumerate((16777216, 65536, 256, 1)))
    return f"CASE WHEN {x} = '' THEN -1::BIGINT ELSE {terms} END"


def _fields(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} <> '' AND regexp_full_match({x}, '\\|+') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({x}, '\\|+$', ''), '|') END"
    )


def _norm_domain(x: str) -> str:
    return f"nullif(regexp_replace(lower({_trim(x)}), '[.?]$', ''), '')"


def _valid_domain(x: str) -> str:
    return (
        f"CASE WHEN length({x}) <= 256 AND regexp_full_match({x}, '[0-9a-z][0-9a-z.-]*\\.[a-z]{{2,4}}') "
        f"THEN {x} END"
    )


def _first_answer(x: str) -> str:
    return (
        f"CASE WHEN {x} = '' THEN '-1' WHEN NOT contains({x}, ';') THEN {x} "
        f"WHEN regexp_full_match({_trim(x)}, ';+') THEN '-1' ELSE split_part({_trim(x)}, ';', 1) END"
    )


def _slot(x: str) -> str:
    m = f"substr({x}, 11, 2)"
    return (
        f"CASE WHEN regexp_full_match({m}, '[0-5][0-9]') "
        f"THEN lpad(CAST(CAST({m} AS INTEGER) // 5 + 1 AS VARCHAR), 2, '0') END"
    )


# Every line of the job's topic, once, with its parsed columns and validation status.
LINE_STATUS_CTE = f"""
msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "key", value, topic, "partition", "offset", "timestamp"
  FROM dns_log WHERE topic = 'dns_raw'
),
sp AS (SELECT *, {_fields('value')} AS fields FROM msg),
pr AS (
  SELECT *,
    len(fields) AS n_fields,
    coalesce(regexp_full_match(fields[1], '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}'), false) AS f0_ok,
    coalesce(regexp_full_match(fields[2], '.+'), false) AS f1_ok,
    coalesce(regexp_full_match(fields[3], '[0-9]{{14}}'), false) AS f2_ok,
    coalesce(regexp_full_match(fields[4], '[0-9.;]*'), false) AS f3_ok,
    fields[1] AS src_ip,
    fields[3] AS time_text,
    fields[4] AS answers,
    {_ip_number('fields[1]')} AS ip_number,
    {_slot('fields[3]')} AS slot,
    CASE WHEN length(fields[3]) >= 10 THEN substr(fields[3], 1, 10) END AS hour,
    CASE WHEN length(fields[3]) >= 8 THEN substr(fields[3], 1, 8) END AS day,
    {_valid_domain(_norm_domain('fields[2]'))} AS domain,
    {_first_answer('fields[4]')} AS target_ip,
    '750000' AS province
  FROM sp
),
st AS (
  SELECT *, CASE
      WHEN value IS NULL OR n_fields < 4 THEN 'too_few_fields'
      WHEN NOT f0_ok THEN 'field_0' WHEN NOT f1_ok THEN 'field_1'
      WHEN NOT f2_ok THEN 'field_2' WHEN NOT f3_ok THEN 'field_3'
      WHEN slot IS NULL THEN 'bad_minute' END AS pre_status
  FROM pr
),
rng AS (SELECT DISTINCT int_startip, int_endip, user_type FROM ip_ranges WHERE location = 750000),
lines AS (
  SELECT st.*, coalesce(r.user_type, '-1') AS user_type, r.int_startip AS range_start,
    CASE WHEN pre_status IS NOT NULL THEN pre_status
         WHEN domain IS NULL THEN 'bad_domain'
         WHEN r.user_type IS NULL THEN 'unknown_ip'
         ELSE 'ok' END AS status
  FROM st LEFT JOIN rng r
    ON st.pre_status IS NULL AND st.ip_number BETWEEN r.int_startip AND r.int_endip
),
ok AS (SELECT * FROM lines WHERE status = 'ok')
"""

REJECTED_LINES_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT topic, "partition", "offset", value, status FROM lines"""

REJECT_SUMMARY_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT status, count(*)::BIGINT AS line_count FROM lines GROUP BY status"""

REJECT_TREND_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT date_trunc('hour', "timestamp") AS arrival_hour, status, count(*)::BIGINT AS line_count
FROM lines GROUP BY ALL"""

FIVE_MINUTE_COUNTS_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT slot, hour, domain, target_ip, user_type, province, substr(hour, 1, 8) AS day,
       count(*)::BIGINT AS query_count
FROM ok GROUP BY slot, hour, domain, target_ip, user_type, province"""


def _domain_analysis(source: str) -> str:
    """CTEs adding main_domain, domain_level and is_cdn to the distinct names of `source`
    (a CTE with a `domain` column); the result CTE is `da`."""
    return f"""
da0 AS (SELECT DISTINCT domain, string_split(domain, '.') AS labels FROM {source} WHERE domain IS NOT NULL),
da1 AS (SELECT *, list_filter(range(2, len(labels) + 1), lambda i: list_contains({_SUFFIX_LIST}, labels[i])) AS p
        FROM da0),
da2 AS (SELECT *, list_min(p) AS k, list_max(p) AS e FROM da1),
da3 AS (SELECT *, CASE WHEN k IS NOT NULL THEN len(list_filter({_CDN_LIST},
          lambda c: contains('.' || array_to_string(labels[k - 1:], '.') || '.', '.' || c || '.'))) > 0
        END AS is_cdn FROM da2),
da4 AS (SELECT *,
          CASE WHEN is_cdn THEN k - 1 WHEN list_contains(p, e - 1) THEN e - 2 ELSE e - 1 END AS s,
          CASE WHEN is_cdn THEN CASE WHEN list_contains(p, k + 1) THEN k + 1 ELSE k END
               ELSE len(labels) END AS en
        FROM da3),
da AS (SELECT domain, CASE WHEN k IS NOT NULL THEN array_to_string(labels[s:en], '.') END AS main_domain,
         CAST(CASE WHEN k IS NOT NULL THEN s END AS INTEGER) AS domain_level, is_cdn FROM da4)"""


_COUNTS_CTE = """
fmc AS (SELECT slot, hour, domain, target_ip, user_type, province, substr(hour, 1, 8) AS day,
               count(*)::BIGINT AS query_count
        FROM ok GROUP BY slot, hour, domain, target_ip, user_type, province)"""

# Delay of valid lines with a real query time, read as UTC.
_DELAYS_CTE = """
dl AS (SELECT *, (epoch_us("timestamp" AT TIME ZONE 'UTC') - epoch_us(qt)) / 1e6 AS delay_s
       FROM (SELECT *, try_strptime(time_text, '%Y%m%d%H%M%S') AS qt FROM ok
             WHERE regexp_full_match(time_text, '[0-9]{14}')) WHERE qt IS NOT NULL)"""

# All non-null lines of all topics, split into fields (for the per-field conversion tables).
_ALL_FIELDS_CTE = f"""
af AS (SELECT {_fields('value')} AS fields FROM dns_log WHERE value IS NOT NULL)"""

# Store cells pivoted to one row per row key.
_CELLS_CTE = """
ck AS (SELECT row_key,
         max(CASE WHEN family = 'f' AND qualifier = 'dns_cnt' THEN value END) AS cnt,
         max(CASE WHEN family = 'f' AND qualifier = 'day' THEN value END) AS dayv,
         bool_or(family = 'f' AND qualifier = 'dns_cnt') AS has_cnt,
         bool_or(family = 'f' AND qualifier = 'day') AS has_day
       FROM total_cells GROUP BY row_key),
ckp AS (SELECT *, CASE WHEN strpos(row_key, '|') > 0 THEN substr(row_key, strpos(row_key, '|') + 1) END AS rest
        FROM ck),
rt AS (SELECT row_key, string_split(rest, '|') AS parts, cnt, dayv FROM ckp
       WHERE has_cnt AND rest IS NOT NULL AND len(string_split(rest, '|')) = 8
         AND regexp_full_match(cnt, '[0-9]+') AND try_cast(cnt AS BIGINT) IS NOT NULL),
totals AS (SELECT row_key, parts[1] AS slot, parts[2] AS hour, parts[3] AS domain, parts[4] AS main_domain,
             parts[5] AS domain_level, parts[6] AS target_ip, parts[7] AS user_type, parts[8] AS province,
             CAST(cnt AS BIGINT) AS total_count, dayv AS day FROM rt)"""

_MERGE_CTE = f"""{_COUNTS_CTE},
{_CELLS_CTE},
mg0 AS (
  SELECT slot, hour, domain, main_domain, domain_level, target_ip, user_type, province,
         total_count AS stored_count, 0::BIGINT AS new_count, day AS sday FROM totals
  UNION ALL
  SELECT slot, hour, domain, 'NULL', '3', target_ip, user_type, province, 0::BIGINT, query_count, NULL FROM fmc),
merged AS (
  SELECT slot, hour, domain, main_domain, domain_level, target_ip, user_type, province,
         coalesce(max(sday), substr(hour, 1, 8)) AS day,
         sum(stored_count)::BIGINT AS stored_count, sum(new_count)::BIGINT AS new_count,
         (sum(stored_count) + sum(new_count))::BIGINT AS total_count
  FROM mg0 GROUP BY slot, hour, domain, main_domain, domain_level, target_ip, user_type, province)"""

_KEY8 = "slot, hour, domain, main_domain, domain_level, target_ip, user_type, province"

LATE_COUNTS_SQL = f"""WITH {LINE_STATUS_CTE},
lt AS (SELECT *, try_strptime(time_text, '%Y%m%d%H%M%S') AS qt FROM ok)
SELECT slot, hour, domain, target_ip, user_type, province, substr(hour, 1, 8) AS day,
       count(*)::BIGINT AS query_count,
       sum(CASE WHEN qt IS NOT NULL AND ("timestamp" AT TIME ZONE 'UTC')
                     > date_trunc('hour', qt) + to_minutes(CAST(slot AS INTEGER) * 5) THEN 1 ELSE 0 END)::BIGINT
         AS late_count
FROM lt GROUP BY slot, hour, domain, target_ip, user_type, province"""

HOURLY_ROLLUP_SQL = f"""WITH {LINE_STATUS_CTE}, {_COUNTS_CTE}
SELECT hour, domain, user_type, province, sum(query_count)::BIGINT AS query_count,
       count(DISTINCT slot)::BIGINT AS active_slots
FROM fmc GROUP BY hour, domain, user_type, province"""

_COMPOSITE = "concat_ws('|', slot, hour, domain, 'NULL', '3', target_ip, user_type, province)"

COMPOSITE_KEYS_SQL = f"""WITH {LINE_STATUS_CTE}, {_COUNTS_CTE}
SELECT slot, hour, domain, target_ip, user_type, province, {_COMPOSITE} AS composite_key FROM fmc"""

SALTED_ROW_KEYS_SQL = f"""WITH {LINE_STATUS_CTE}, {_COUNTS_CTE}
SELECT {_COMPOSITE} AS composite_key, substr(md5({_COMPOSITE}), 1, 8) || '|' || {_COMPOSITE} AS row_key FROM fmc"""

COUNT_RECORDS_SQL = f"""WITH {LINE_STATUS_CTE}, {_COUNTS_CTE}
SELECT {_COMPOSITE} AS composite_key, query_count, substr(hour, 1, 8) AS day FROM fmc"""

COUNT_CELLS_SQL = f"""WITH {LINE_STATUS_CTE}, {_COUNTS_CTE},
k AS (SELECT substr(md5({_COMPOSITE}), 1, 8) || '|' || {_COMPOSITE} AS row_key, query_count, day FROM fmc)
SELECT row_key, 'f' AS family, 'dns_cnt' AS qualifier, CAST(query_count AS VARCHAR) AS value FROM k
UNION ALL
SELECT row_key, 'f', 'day', day FROM k"""

REJECT_EXAMPLES_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT status, topic, "partition", "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY status ORDER BY "partition", "offset") AS rn
  FROM lines WHERE status <> 'ok') WHERE rn <= 5"""

PARSE_QUERIES_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT topic, "partition", "offset", slot, hour, domain, target_ip, user_type, province
FROM lines WHERE status IN ('ok', 'bad_domain', 'unknown_ip')"""

USABLE_QUERIES_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT topic, "partition", "offset", slot, hour, domain, target_ip, user_type, province FROM ok"""

SPLIT_FIELDS_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT topic, "partition", "offset", fields, CAST(len(fields) AS INTEGER) AS n_fields FROM sp
WHERE value IS NOT NULL"""

CHECK_FIELD_COUNT_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT topic, "partition", "offset", CAST(len(fields) AS INTEGER) AS n_fields,
       coalesce(len(fields) >= 4, false) AS enough_fields FROM sp"""

CHECK_FIELD_PATTERNS_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT topic, "partition", "offset", f0_ok, f1_ok, f2_ok, f3_ok, f0_ok AND f1_ok AND f2_ok AND f3_ok AS is_valid
FROM pr WHERE n_fields >= 4"""

VALID_LINES_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT topic, "partition", "offset", value FROM pr WHERE n_fields >= 4 AND f0_ok AND f1_ok AND f2_ok AND f3_ok"""

TAG_PROVINCE_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT topic, "partition", "offset", '750000' AS province FROM pr WHERE n_fields >= 4"""

IPV4_NUMBERS_SQL = f"""WITH {_ALL_FIELDS_CTE}
SELECT src_ip, {_ip_number('src_ip')} AS ip_number
FROM (SELECT DISTINCT fields[1] AS src_ip FROM af WHERE len(fields) >= 1)"""

FIRST_ANSWER_IP_SQL = f"""WITH {_ALL_FIELDS_CTE}
SELECT answers, {_first_answer('answers')} AS target_ip
FROM (SELECT DISTINCT fields[4] AS answers FROM af WHERE len(fields) >= 4)"""

FIVE_MINUTE_SLOTS_SQL = f"""WITH {_ALL_FIELDS_CTE}
SELECT time_text, {_slot('time_text')} AS slot
FROM (SELECT DISTINCT fields[3] AS time_text FROM af WHERE len(fields) >= 3)"""

HOUR_AND_DAY_SQL = f"""WITH {_ALL_FIELDS_CTE}
SELECT time_text, CASE WHEN length(time_text) >= 10 THEN substr(time_text, 1, 10) END AS hour,
       CASE WHEN length(time_text) >= 8 THEN substr(time_text, 1, 8) END AS day
FROM (SELECT DISTINCT fields[3] AS time_text FROM af WHERE len(fields) >= 3)"""

_RAW_DOMAINS_CTE = f"""{_ALL_FIELDS_CTE},
rd AS (SELECT DISTINCT fields[2] AS domain_raw FROM af WHERE len(fields) >= 2),
vd AS (SELECT domain_raw, {_valid_domain(_norm_domain('domain_raw'))} AS domain FROM rd)"""

NORMALIZE_DOMAINS_SQL = f"""WITH {_RAW_DOMAINS_CTE}
SELECT domain_raw, {_norm_domain('domain_raw')} AS domain_norm FROM rd"""

VALIDATE_DOMAINS_SQL = f"""WITH {_RAW_DOMAINS_CTE}
SELECT domain_raw, domain FROM vd"""

MAIN_DOMAINS_SQL = f"""WITH {_RAW_DOMAINS_CTE}, {_domain_analysis('vd')}
SELECT domain, main_domain FROM da"""

DOMAIN_LEVELS_SQL = f"""WITH {_RAW_DOMAINS_CTE}, {_domain_analysis('vd')}
SELECT domain, domain_level FROM da"""

CDN_DOMAINS_SQL = f"""WITH {_RAW_DOMAINS_CTE}, {_domain_analysis('vd')}
SELECT domain, is_cdn FROM da"""

DAY_TOTALS_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT day, user_type, count(*)::BIGINT AS query_count, count(DISTINCT domain)::BIGINT AS domain_count
FROM ok GROUP BY day, user_type"""

TOP_DOMAINS_PER_SLOT_SQL = f"""WITH {LINE_STATUS_CTE},
c AS (SELECT hour, slot, domain, count(*)::BIGINT AS query_count FROM ok GROUP BY hour, slot, domain)
SELECT hour, slot, CAST(rank AS INTEGER) AS rank, domain, query_count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour, slot ORDER BY query_count DESC, domain COLLATE C ASC) AS rank
  FROM c) WHERE rank <= 10"""

TOP_ANSWER_IPS_SQL = f"""WITH {LINE_STATUS_CTE},
c AS (SELECT day, target_ip, count(*)::BIGINT AS query_count, count(DISTINCT domain)::BIGINT AS domain_count
      FROM ok WHERE target_ip NOT IN ('-1', '') GROUP BY day, target_ip)
SELECT day, CAST(rank AS INTEGER) AS rank, target_ip, query_count, domain_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY query_count DESC, target_ip COLLATE C ASC) AS rank
  FROM c) WHERE rank <= 20"""

USER_TYPE_MIX_SQL = f"""WITH {LINE_STATUS_CTE},
c AS (SELECT hour, user_type, count(*)::BIGINT AS query_count FROM ok GROUP BY hour, user_type)
SELECT hour, user_type, query_count, query_count / sum(query_count) OVER (PARTITION BY hour) AS share FROM c"""

TOP_CLIENTS_SQL = f"""WITH {LINE_STATUS_CTE},
c AS (SELECT hour, src_ip, user_type, count(*)::BIGINT AS query_count,
             count(DISTINCT domain)::BIGINT AS domain_count FROM ok GROUP BY hour, src_ip, user_type)
SELECT hour, CAST(rank AS INTEGER) AS rank, src_ip, user_type, query_count, domain_count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY query_count DESC, src_ip COLLATE C ASC) AS rank
  FROM c) WHERE rank <= 10"""

SLOT_SPIKES_SQL = f"""WITH {LINE_STATUS_CTE},
c AS (SELECT day, hour, slot, domain, count(*)::BIGINT AS query_count FROM ok GROUP BY day, hour, slot, domain),
b AS (SELECT *, sum(query_count) OVER (PARTITION BY day, domain) / 288.0 AS baseline FROM c)
SELECT day, hour, slot, domain, query_count, baseline FROM b
WHERE query_count >= 20 AND query_count >= 10 * baseline"""

LATENESS_PROFILE_SQL = f"""WITH {LINE_STATUS_CTE}, {_DELAYS_CTE}
SELECT band, count(*)::BIGINT AS line_count, max(delay_s) AS max_delay_s FROM (
  SELECT *, CASE WHEN delay_s < 0 THEN 'early' WHEN delay_s < 60 THEN 'under_1m'
                 WHEN delay_s < 300 THEN '1m_5m' WHEN delay_s < 3600 THEN '5m_1h'
                 WHEN delay_s < 21600 THEN '1h_6h' WHEN delay_s < 86400 THEN '6h_24h'
                 ELSE 'over_24h' END AS band FROM dl) GROUP BY band"""

ANSWER_IP_FANOUT_SQL = f"""WITH {LINE_STATUS_CTE},
e AS (SELECT day, domain, unnest(list_filter(list_transform(string_split(answers, ';'),
        lambda x: {_trim('x')}), lambda x: x <> '')) AS entry FROM ok),
a AS (SELECT day, domain, count(DISTINCT entry)::BIGINT AS address_count FROM e GROUP BY day, domain),
l AS (SELECT day, domain, count(*)::BIGINT AS line_count,
             count(DISTINCT CASE WHEN target_ip NOT IN ('-1', '') THEN target_ip END)::BIGINT AS first_ip_count
      FROM ok GROUP BY day, domain)
SELECT l.day, l.domain, line_count, coalesce(address_count, 0)::BIGINT AS address_count, first_ip_count
FROM l LEFT JOIN a ON l.day = a.day AND l.domain = a.domain"""

RESOLUTION_HISTORY_SQL = f"""WITH {LINE_STATUS_CTE},
e AS (SELECT domain, time_text, unnest(list_distinct(list_filter(list_transform(string_split(answers, ';'),
        lambda x: {_trim('x')}), lambda x: x <> ''))) AS address FROM ok)
SELECT domain, address, min(time_text) AS first_seen, max(time_text) AS last_seen, count(*)::BIGINT AS line_count
FROM e GROUP BY domain, address"""

NO_ANSWER_SHARE_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT day, domain, count(*)::BIGINT AS line_count,
       sum(CASE WHEN target_ip = '-1' THEN 1 ELSE 0 END)::BIGINT AS no_answer_count,
       sum(CASE WHEN target_ip = '-1' THEN 1 ELSE 0 END) / count(*) AS no_answer_share
FROM ok GROUP BY day, domain"""

DOMAIN_FIRST_SEEN_SQL = f"""WITH {LINE_STATUS_CTE}
SELECT domain, min(hour COLLATE C) AS first_hour, min("timestamp") AS first_arrival, count(*)::BIGINT AS line_count
FROM ok GROUP BY domain"""

ENRICHED_COUNTS_SQL = f"""WITH {LINE_STATUS_CTE}, {_COUNTS_CTE}, {_domain_analysis('fmc')}
SELECT slot, hour, fmc.domain, coalesce(da.main_domain, fmc.domain) AS main_domain,
       coalesce(CAST(da.domain_level AS VARCHAR), '-1') AS domain_level,
       target_ip, user_type, province, day, query_count
FROM fmc LEFT JOIN da ON fmc.domain = da.domain"""

MAIN_DOMAIN_COUNTS_SQL = f"""WITH {LINE_STATUS_CTE}, {_domain_analysis('ok')}
SELECT day, coalesce(da.main_domain, ok.domain) AS main_domain, count(*)::BIGINT AS query_count,
       count(DISTINCT ok.domain)::BIGINT AS domain_count
FROM ok LEFT JOIN da ON ok.domain = da.domain GROUP BY day, coalesce(da.main_domain, ok.domain)"""

CDN_SHARE_SQL = f"""WITH {LINE_STATUS_CTE}, {_domain_analysis('ok')}
SELECT hour, count(*)::BIGINT AS query_count,
       sum(CASE WHEN da.is_cdn THEN 1 ELSE 0 END)::BIGINT AS cdn_count,
       sum(CASE WHEN da.is_cdn THEN 1 ELSE 0 END) / count(*) AS cdn_share
FROM ok LEFT JOIN da ON ok.domain = da.domain GROUP BY hour"""

DOMAIN_LEVEL_HISTOGRAM_SQL = f"""WITH {LINE_STATUS_CTE}, {_domain_analysis('ok')}
SELECT da.domain_level, count(*)::BIGINT AS line_count, count(DISTINCT ok.domain)::BIGINT AS domain_count
FROM ok LEFT JOIN da ON ok.domain = da.domain GROUP BY da.domain_level"""

APPROX_TOP_DOMAINS_SQL = f"""WITH {LINE_STATUS_CTE},
c AS (SELECT day, domain, count(*)::BIGINT AS est_count FROM ok GROUP BY day, domain),
d AS (SELECT day, sum(est_count)::BIGINT AS day_lines FROM c GROUP BY day)
SELECT c.day, domain, est_count, day_lines FROM c JOIN d ON c.day = d.day WHERE est_count >= 0.001 * day_lines"""

JDBC_RANGES_SQL = """SELECT range_id, location, int_startip, int_endip, user_type FROM ip_ranges"""

PROVINCE_RANGES_SQL = """SELECT DISTINCT int_startip, int_endip, user_type FROM ip_ranges WHERE location = 750000"""

RANGE_AUDIT_SQL = """
WITH b AS (
  SELECT range_id, location, int_startip, int_endip, user_type,
    CASE WHEN int_startip IS NULL OR int_endip IS NULL OR user_type IS NULL THEN 'null_field'
         WHEN int_startip > int_endip THEN 'inverted' END AS pre
  FROM ip_ranges),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY location, int_startip, int_endip, user_type ORDER BY range_id) AS copy_no,
    max(CASE WHEN pre IS NULL THEN int_endip END) OVER (
      PARTITION BY location ORDER BY int_startip, int_endip, user_type COLLATE C, range_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM b)
SELECT range_id, location, int_startip, int_endip, user_type, finding FROM (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre WHEN copy_no > 1 THEN 'duplicate'
                 WHEN int_startip <= prior_end THEN 'overlap' END AS finding FROM o)
WHERE finding IS NOT NULL"""

IP_RANGE_JOIN_SQL = f"""WITH {LINE_STATUS_CTE},
a AS (SELECT DISTINCT src_ip FROM pr WHERE n_fields >= 4 AND f0_ok AND f1_ok AND f2_ok AND f3_ok),
n AS (SELECT src_ip, {_ip_number('src_ip')} AS ip_number FROM a)
SELECT src_ip, ip_number, coalesce(r.user_type, '-1') AS user_type
FROM n LEFT JOIN rng r ON ip_number BETWEEN r.int_startip AND r.int_endip"""

RANGE_USAGE_SQL = f"""WITH {LINE_STATUS_CTE},
u AS (SELECT range_start, count(*)::BIGINT AS line_count, count(DISTINCT src_ip)::BIGINT AS client_count
      FROM ok GROUP BY range_start)
SELECT int_startip, int_endip, user_type, coalesce(line_count, 0)::BIGINT AS line_count,
       coalesce(client_count, 0)::BIGINT AS client_count
FROM rng LEFT JOIN u ON rng.int_startip = u.range_start"""

UNKNOWN_IP_BLOCKS_SQL = f"""WITH {LINE_STATUS_CTE},
b AS (SELECT (ip_number // 256) * 256 AS block_start, count(*)::BIGINT AS line_count,
             count(DISTINCT src_ip)::BIGINT AS client_count
      FROM lines WHERE status = 'unknown_ip' AND ip_number >= 0 GROUP BY 1),
o AS (SELECT * FROM ip_ranges WHERE location IS NOT NULL AND location <> 750000 AND int_startip <= int_endip)
SELECT block_start, line_count, client_count,
       EXISTS (SELECT 1 FROM o WHERE b.block_start BETWEEN o.int_startip AND o.int_endip) AS in_other_province
FROM b"""

RANGE_COALESCE_SQL = """
WITH u AS (SELECT DISTINCT location, int_startip, int_endip, user_type FROM ip_ranges
           WHERE location IS NOT NULL AND int_startip IS NOT NULL AND int_endip IS NOT NULL
             AND user_type IS NOT NULL AND int_startip <= int_endip),
o AS (SELECT *, lag(int_endip) OVER w AS prev_end, lag(user_type) OVER w AS prev_type FROM u
      WINDOW w AS (PARTITION BY location ORDER BY int_startip, int_endip, user_type COLLATE C)),
r AS (SELECT *, sum(CASE WHEN prev_end IS NOT NULL AND prev_type = user_type AND int_startip = prev_end + 1
                         THEN 0 ELSE 1 END)
                  OVER (PARTITION BY location ORDER BY int_startip, int_endip, user_type COLLATE C
                        ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT location, min(int_startip) AS int_startip, max(int_endip) AS int_endip, min(user_type) AS user_type,
       count(*)::BIGINT AS range_count
FROM r GROUP BY location, run"""

RANGE_GAPS_SQL = """
WITH u AS (SELECT location, int_startip, int_endip FROM ip_ranges
           WHERE location IS NOT NULL AND int_startip IS NOT NULL AND int_endip IS NOT NULL
             AND int_startip <= int_endip),
o AS (SELECT *, max(int_endip) OVER (PARTITION BY location ORDER BY int_startip, int_endip
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end FROM u)
SELECT location, prior_end + 1 AS gap_start, int_startip - 1 AS gap_end, int_startip - 1 - prior_end AS gap_size
FROM o WHERE int_startip > prior_end + 1"""

RANGE_REPAIR_SQL = """
WITH u AS (SELECT DISTINCT location, int_startip, int_endip, user_type, range_id, updated_at FROM ip_ranges
           WHERE location IS NOT NULL AND int_startip <= int_endip AND user_type IS NOT NULL),
e AS (SELECT location, int_startip AS address FROM u UNION SELECT location, int_endip + 1 FROM u),
o AS (SELECT e.location, e.address, u.user_type, u.range_id, u.int_startip, u.int_endip,
        row_number() OVER (PARTITION BY e.location, e.address
          ORDER BY u.updated_at DESC NULLS LAST, u.range_id DESC NULLS LAST, u.user_type COLLATE C DESC,
                   u.int_startip DESC, u.int_endip DESC) AS place
      FROM e LEFT JOIN u ON e.location = u.location AND e.address BETWEEN u.int_startip AND u.int_endip),
w AS (SELECT *, {'a': range_id, 'b': user_type, 'c': int_startip, 'd': int_endip} AS owner FROM o WHERE place = 1),
c AS (SELECT *, owner IS DISTINCT FROM lag(owner) OVER (PARTITION BY location ORDER BY address) AS changed FROM w),
r AS (SELECT *, lead(address) OVER (PARTITION BY location ORDER BY address) AS next FROM c WHERE changed)
SELECT location, address AS int_startip, next - 1 AS int_endip, user_type, range_id FROM r WHERE user_type IS NOT NULL"""

READ_TOTALS_SQL = f"""WITH {_CELLS_CTE}
SELECT row_key, slot, hour, domain, main_domain, domain_level, target_ip, user_type, province, total_count, day
FROM totals"""

MERGE_COUNTS_SQL = f"""WITH {LINE_STATUS_CTE}, {_MERGE_CTE}
SELECT {_KEY8}, day, stored_count, new_count, total_count FROM merged"""

ENRICHED_MERGE_COUNTS_SQL = f"""WITH {LINE_STATUS_CTE}, {_COUNTS_CTE}, {_CELLS_CTE}, {_domain_analysis('fmc')},
both_sides AS (
  SELECT {_KEY8}, total_count AS stored_count, 0::BIGINT AS new_count, day AS sday FROM totals
  UNION ALL
  SELECT slot, hour, fmc.domain, coalesce(da.main_domain, fmc.domain),
         coalesce(CAST(da.domain_level AS VARCHAR), '-1'), target_ip, user_type, province, 0::BIGINT, query_count, NULL
  FROM fmc LEFT JOIN da ON fmc.domain = da.domain)
SELECT {_KEY8}, coalesce(max(sday), substr(hour, 1, 8)) AS day, sum(stored_count)::BIGINT AS stored_count,
       sum(new_count)::BIGINT AS new_count, (sum(stored_count) + sum(new_count))::BIGINT AS total_count
FROM both_sides GROUP BY {_KEY8}"""

DAY_RECOUNT_SQL = f"""WITH {LINE_STATUS_CTE}, {_COUNTS_CTE}, {_CELLS_CTE}
SELECT {_KEY8}, substr(hour, 1, 8) AS day, total_count FROM totals WHERE substr(hour, 1, 8) <> '20260302'
UNION ALL
SELECT slot, hour, domain, 'NULL', '3', target_ip, user_type, province, day, query_count FROM fmc WHERE day = '20260302'"""

REKEY_TOTALS_SQL = f"""WITH {_CELLS_CTE}, {_domain_analysis('totals')},
keyed AS (SELECT slot, hour, t.domain, coalesce(da.main_domain, t.domain) AS main_domain,
                 coalesce(CAST(da.domain_level AS VARCHAR), '-1') AS domain_level, target_ip, user_type, province, total_count
          FROM totals t LEFT JOIN da ON t.domain = da.domain)
SELECT substr(md5(concat_ws('|', {_KEY8})), 1, 8) || '|' || concat_ws('|', {_KEY8}) AS row_key, {_KEY8},
       sum(total_count)::BIGINT AS total_count, substr(hour, 1, 8) AS day
FROM keyed GROUP BY {_KEY8}"""

STORE_COMPACTION_SQL = f"""WITH {_CELLS_CTE},
named AS (SELECT stream_id, batch_id FROM batch_log UNION SELECT stream_id, batch_id FROM count_deltas),
later AS (SELECT * FROM named n WHERE NOT EXISTS (
  SELECT 1 FROM batch_log b WHERE b.stream_id = n.stream_id AND b.state = 'compacted' AND b.batch_id >= n.batch_id)),
unfinished AS (SELECT stream_id, min(batch_id) AS first FROM later ANTI JOIN (
  SELECT stream_id, batch_id FROM batch_log WHERE state = 'committed') USING (stream_id, batch_id) GROUP BY stream_id),
both_sides AS (
  SELECT {_KEY8}, day, total_count FROM totals
  UNION ALL
  SELECT {_KEY8}, NULL, query_count FROM (SELECT DISTINCT * FROM count_deltas) JOIN later USING (stream_id, batch_id)
  LEFT JOIN unfinished USING (stream_id) WHERE first IS NULL OR batch_id < first)
SELECT {_KEY8}, coalesce(max(day), substr(hour, 1, 8)) AS day, sum(total_count)::BIGINT AS total_count
FROM both_sides GROUP BY {_KEY8}"""

STREAM_COUNTS_SQL = f"""WITH {LINE_STATUS_CTE}, {_MERGE_CTE}
SELECT {_KEY8}, day, total_count FROM merged"""

DAY_EXPORT_SQL = f"""WITH {LINE_STATUS_CTE}, {_MERGE_CTE}
SELECT {_KEY8}, day, total_count FROM merged WHERE day = '20260302'"""

COUNT_SINK_SQL = f"""WITH {LINE_STATUS_CTE}, {_MERGE_CTE},
up AS (SELECT substr(md5(concat_ws('|', {_KEY8})), 1, 8) || '|' || concat_ws('|', {_KEY8}) AS row_key,
              total_count, day FROM merged WHERE new_count > 0)
SELECT row_key, family, qualifier, value FROM (
  SELECT DISTINCT row_key, family, qualifier, value FROM total_cells) c
WHERE row_key NOT IN (SELECT row_key FROM up)
UNION ALL SELECT row_key, 'f', 'dns_cnt', CAST(total_count AS VARCHAR) FROM up
UNION ALL SELECT row_key, 'f', 'day', day FROM up"""

STORE_INTEGRITY_SQL = f"""WITH {_CELLS_CTE},
p AS (SELECT row_key, rest, cnt, dayv, has_cnt, has_day, string_split(rest, '|') AS parts FROM ckp)
SELECT row_key, problem FROM (
  SELECT row_key, 'bad_salt' AS problem FROM p
    WHERE rest IS NULL OR split_part(row_key, '|', 1) <> substr(md5(coalesce(rest, '')), 1, 8)
  UNION ALL SELECT row_key, 'bad_parts' FROM p WHERE rest IS NULL OR len(parts) <> 8
  UNION ALL SELECT row_key, 'missing_count' FROM p WHERE NOT has_cnt
  UNION ALL SELECT row_key, 'bad_count' FROM p WHERE has_cnt AND NOT coalesce(regexp_full_match(cnt, '[0-9]+'), false)
  UNION ALL SELECT row_key, 'missing_day' FROM p WHERE NOT has_day
  UNION ALL SELECT row_key, 'day_mismatch' FROM p
    WHERE has_day AND rest IS NOT NULL AND len(parts) >= 2 AND dayv IS DISTINCT FROM substr(parts[2], 1, 8))"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset")::BIGINT AS message_count
FROM dns_log GROUP BY topic, "partition\""""

_LATEST_CTE = """
dc AS (SELECT DISTINCT * FROM offset_commits),
lc AS (SELECT group_id, topic, "partition", "offset", commit_ts, commit_count FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY commit_ts DESC, "offset" DESC NULLS LAST) AS rn,
            count(*) OVER (PARTITION BY group_id, topic, "partition") AS commit_count
  FROM dc) WHERE rn = 1)"""

LATEST_COMMITS_SQL = f"""WITH {_LATEST_CTE}
SELECT group_id, topic, "partition", "offset", commit_ts, commit_count::BIGINT AS commit_count FROM lc"""

_BOUNDS_CTE = """
pb AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
       FROM dns_log GROUP BY topic, "partition")"""

RESUME_FROM_OFFSETS_SQL = f"""WITH {_LATEST_CTE}, {_BOUNDS_CTE},
rp AS (SELECT pb.topic, pb."partition",
         CASE WHEN lc."offset" IS NOT NULL AND lc."offset" >= earliest THEN lc."offset" ELSE earliest END AS resume
       FROM pb LEFT JOIN (SELECT * FROM lc WHERE group_id = 'dnscount-750000') lc
         ON pb.topic = lc.topic AND pb."partition" = lc."partition")
SELECT DISTINCT l.topic, l."partition", l."offset", l."key", l.value, l."timestamp"
FROM dns_log l JOIN rp ON l.topic = rp.topic AND l."partition" = rp."partition"
WHERE l."offset" >= rp.resume"""

RESUMED_STREAM_COUNTS_SQL = f"""WITH {LINE_STATUS_CTE}, {_CELLS_CTE}, {_LATEST_CTE}, {_BOUNDS_CTE},
pending AS (
  SELECT ok.* FROM ok JOIN pb USING (topic, "partition")
  LEFT JOIN (SELECT topic, "partition", "offset" AS saved FROM lc WHERE group_id = 'dnscount-750000') USING (topic, "partition")
  WHERE ok."offset" >= CASE WHEN saved >= earliest THEN saved ELSE earliest END),
both_sides AS (
  SELECT {_KEY8}, day, 0 AS new_count, total_count FROM totals
  UNION ALL
  SELECT slot, hour, domain, 'NULL', '3', target_ip, user_type, province, NULL, 1, 1 FROM pending)
SELECT {_KEY8}, coalesce(max(day), substr(hour, 1, 8)) AS day, sum(new_count)::BIGINT AS new_count,
       sum(total_count)::BIGINT AS total_count
FROM both_sides GROUP BY {_KEY8}"""

CONSUMER_LAG_SQL = f"""WITH {_LATEST_CTE}, {_BOUNDS_CTE},
g AS (SELECT DISTINCT group_id FROM offset_commits),
x AS (SELECT g.group_id, pb.*, lc."offset" AS committed FROM g CROSS JOIN pb
      LEFT JOIN lc ON lc.group_id = g.group_id AND lc.topic = pb.topic AND lc."partition" = pb."partition")
SELECT group_id, topic, "partition", committed,
       CASE WHEN committed IS NOT NULL AND committed >= earliest THEN committed ELSE earliest END AS resume_offset,
       end_offset,
       end_offset - CASE WHEN committed IS NOT NULL AND committed >= earliest THEN committed ELSE earliest END AS lag,
       coalesce(committed < earliest, false) AS expired
FROM x"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM dns_log),
o AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS gap_size
FROM o WHERE "offset" > prev + 1"""

INGEST_RATE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM dns_log)
SELECT topic, "partition", date_trunc('minute', "timestamp") AS minute, count(*)::BIGINT AS message_count,
       sum(coalesce(octet_length(encode(value)), 0))::BIGINT AS value_bytes
FROM m GROUP BY topic, "partition", date_trunc('minute', "timestamp")"""

DEDUP_REPLAYED_LINES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") "key", value, topic, "partition", "offset", "timestamp"
FROM dns_log"""

LOG_SOURCE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") "key", value, topic, "partition", "offset", "timestamp"
FROM dns_log WHERE topic = 'dns_raw'"""

PRODUCER_DUPLICATES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM dns_log WHERE value IS NOT NULL AND value <> '')
SELECT topic, value, count(*)::BIGINT AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM m GROUP BY topic, value HAVING count(*) >= 2"""

TOTALS_RECONCILIATION_SQL = f"""WITH log_side AS ({FIVE_MINUTE_COUNTS_SQL}), store_side AS ({STORE_COMPACTION_SQL}),
stored AS (SELECT slot, hour, domain, target_ip, user_type, province, sum(total_count) AS s FROM store_side GROUP BY ALL),
keys AS (SELECT hour, query_count AS l, s FROM log_side FULL JOIN stored USING (slot, hour, domain, target_ip, user_type, province))
SELECT hour, coalesce(sum(l), 0)::BIGINT AS log_count, coalesce(sum(s), 0)::BIGINT AS stored_count,
       count(*) FILTER (s IS NULL) AS missing_keys, count(*) FILTER (l IS NULL) AS extra_keys,
       count(*) FILTER (s < l) AS low_keys, count(*) FILTER (s > l) AS high_keys,
       count(l) > 0 AND count(*) FILTER (l IS DISTINCT FROM s) > 0 AS needs_repair
FROM keys GROUP BY hour"""

# Pairs at a Damerau-Levenshtein distance of one, named by their lengths and the places that differ.
GENERATED_NAMES_SQL = f"""WITH {LINE_STATUS_CTE},
named AS (SELECT domain FROM st WHERE pre_status IS NULL AND domain IS NOT NULL), {_domain_analysis('named')},
c AS (SELECT main_domain, count(*)::BIGINT AS n, '^' || split_part(main_domain, '.', 1) || '$' AS word
      FROM named JOIN da USING (domain) WHERE main_domain IS NOT NULL GROUP BY ALL),
p AS (SELECT main_domain, n, unnest(list_transform(range(1, length(word)), lambda i: word[i:i + 1])) AS pair FROM c),
s AS (SELECT pair, count(*) AS n_pair FROM p WHERE n >= 10 GROUP BY pair),
f AS (SELECT pair[1] AS a, sum(n_pair) AS n_first FROM s GROUP BY a)
SELECT main_domain, n AS query_count, avg(-log2((coalesce(n_pair, 0) + 1) / (coalesce(n_first, 0) + 38))) AS score
FROM p LEFT JOIN s USING (pair) LEFT JOIN f ON pair[1] = a GROUP BY ALL"""

LOOKALIKE_DOMAINS_SQL = f"""WITH {LINE_STATUS_CTE},
named AS (SELECT domain FROM st WHERE pre_status IS NULL AND domain IS NOT NULL), {_domain_analysis('named')},
c AS (SELECT main_domain AS name, count(*)::BIGINT AS n FROM named JOIN da USING (domain) WHERE main_domain IS NOT NULL GROUP BY ALL)
SELECT l.name AS lookalike, t.name AS target,
       CASE WHEN length(l.name) > length(t.name) THEN 'added' WHEN length(l.name) < length(t.name) THEN 'removed'
            WHEN hamming(l.name, t.name) = 1 THEN 'replaced' ELSE 'swapped' END AS change,
       l.n AS lookalike_count, t.n AS target_count
FROM c l JOIN c t ON t.n >= 10 * l.n AND abs(length(l.name) - length(t.name)) <= 1 AND damerau_levenshtein(l.name, t.name) = 1"""


def _number(x: str) -> str:
    return f"try_cast(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN {x} END AS INTEGER)"


QUERY_ARCHIVE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") *, {_fields('value')} AS f FROM dns_log),
q AS (SELECT *, try_strptime(f[3], '%Y%m%d%H%M%S') AS query_time FROM m
      WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}')
        AND regexp_full_match(f[2], '.+') AND regexp_full_match(f[3], '[0-9]{{14}}') AND regexp_full_match(f[4], '[0-9.;]*'))
SELECT topic, "partition", "offset", "timestamp" AS arrived_at, f[1] AS client_ip, {_norm_domain('f[2]')} AS domain, query_time,
       list_filter(string_split(f[4], ';'), lambda x: x <> '') AS answers, {_number('f[5]')} AS qtype,
       {_number('f[6]')} AS rcode, {_number('f[7]')} AS ttl, nullif(f[8], '') AS resolver
FROM q WHERE query_time IS NOT NULL"""
