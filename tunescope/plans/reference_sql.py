"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over the stored tables registered as views under their
table names. They restate each job's result independently of its Spark plan and are
compared with the jobs in the test suite. Shared building blocks (the split rule, the
typed loaders) are common table expressions composed below.
"""

from __future__ import annotations

from tunescope import schemas
from tunescope.plans.common import DEFAULT_DAY


def _split(line: str, sep: str) -> str:
    """The split-and-unquote rule as a DuckDB list expression."""
    esc = "[|]" if sep == "|" else sep
    stripped = f"regexp_replace({line}, '({esc})+$', '')"
    return (
        f"CASE WHEN {line} = '' THEN [''] "
        f"WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split(replace({stripped}, '\"', ''), '{sep}') END"
    )


_INT_TEXT = r"\s*[+-]?[0-9]+\s*"
_DOUBLE_TEXT = r"\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*"


def _typed(field: str, kind: str) -> str:
    if kind == "string":
        return field
    trimmed = f"regexp_replace({field}, '^\\s+|\\s+$', '', 'g')"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({field}, '{_INT_TEXT}') THEN TRY_CAST({trimmed} AS INTEGER) END"
    return f"CASE WHEN regexp_full_match({field}, '{_DOUBLE_TEXT}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


def _classified(table: str, sep: str, layout, header: str, guard: int, per_day: bool = False) -> str:
    """Per line: status, n_fields, bad_column and typed columns (DuckDB)."""
    day = (
        ", CAST(strptime(regexp_extract(file_name, '([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS day"
        if per_day else ""
    )
    if header == "none":
        hdr = "FALSE"
        header_cte = ""
    elif per_day:
        header_cte = (
            f"{table}_hdr AS (SELECT day, arg_min(line, file_name) AS h FROM {table}_src "
            f"WHERE line_no = 1 GROUP BY day), "
        )
        hdr = f"coalesce(line = (SELECT h FROM {table}_hdr WHERE {table}_hdr.day IS NOT DISTINCT FROM s.day AND s.day IS NOT NULL), FALSE)"
    else:
        header_cte = (
            f"{table}_hdr AS (SELECT arg_min(line, file_name) AS h FROM {table}_src WHERE line_no = 1), "
        )
        hdr = f"coalesce(line = (SELECT h FROM {table}_hdr), FALSE)"
    typed = ", ".join(
        f"{_typed(f'fields[{i + 1}]', kind)} AS \"{name}\"" for i, (name, kind) in enumerate(layout)
    )
    bad = " ".join(
        f"WHEN \"{name}\" IS NULL THEN '{name}'" for name, _ in layout
    )
    return (
        f"{table}_src AS (SELECT file_name, line_no, line{day} FROM {table}), "
        f"{header_cte}"
        f"{table}_split AS (SELECT s.*, {hdr} AS is_header, {_split('line', sep)} AS fields FROM {table}_src s), "
        f"{table}_typed AS (SELECT *, len(fields) AS n_fields, {typed} FROM {table}_split), "
        f"{table}_cls AS (SELECT *, CASE WHEN is_header THEN 'header' "
        f"WHEN n_fields < {guard} THEN 'guarded' "
        f"WHEN (CASE {bad} END) IS NOT NULL THEN 'quarantined' ELSE 'loaded' END AS status, "
        f"CASE {bad} END AS first_bad FROM {table}_typed)"
    )


def _cols(layout) -> str:
    return ", ".join(f'"{c}"' for c, _ in layout)


CLASSIFIED = {
    "account_lines": _classified("account_lines", "|", schemas.ACCOUNT_LAYOUT, "none", 0),
    "device_account_lines": _classified("device_account_lines", "|", schemas.DEVICE_ACCOUNT_LAYOUT, "table", 4),
    "profile_lines": _classified("profile_lines", ",", schemas.PROFILE_LAYOUT, "table", 16),
    "attribute_lines": _classified("attribute_lines", ",", schemas.ATTRIBUTE_LAYOUT, "table", 0),
    "exclusion_lines": _classified("exclusion_lines", ",", schemas.EXCLUSION_LAYOUT, "table", 0),
    "telemetry_lines": _classified("telemetry_lines", ",", schemas.TELEMETRY_LAYOUT, "day", 13, per_day=True),
}
LAYOUTS = {
    "account_lines": schemas.ACCOUNT_LAYOUT,
    "device_account_lines": schemas.DEVICE_ACCOUNT_LAYOUT,
    "profile_lines": schemas.PROFILE_LAYOUT,
    "attribute_lines": schemas.ATTRIBUTE_LAYOUT,
    "exclusion_lines": schemas.EXCLUSION_LAYOUT,
    "telemetry_lines": schemas.TELEMETRY_LAYOUT,
}


def _loaded(table: str, name: str) -> str:
    return f"{name} AS (SELECT {_cols(LAYOUTS[table])} FROM {table}_cls WHERE status = 'loaded')"


def _with(*parts: str) -> str:
    return "WITH " + ", ".join(parts) + " "


def with_loaded(table: str, name: str, *extra: str) -> str:
    """Start of a query on the typed rows of ``table``, with ``extra`` columns, as ``name``."""
    columns = ", ".join([_cols(LAYOUTS[table]), *extra])
    return f"WITH {CLASSIFIED[table]}, {name} AS (SELECT {columns} FROM {table}_cls WHERE status = 'loaded')"


PROFILES = _with(CLASSIFIED["profile_lines"], _loaded("profile_lines", "profiles"))

LIVE = "deliveryMedium = 'IP' AND assetClass = 'LINEAR_TV'"
FLAT = (
    "device.receiverId AS receiverId, device.macAddress AS macAddress, "
    "device.deviceType AS deviceType, device.partner AS partner, device.ipAddress AS ipAddress, "
    "device.firmwareVersion AS firmwareVersion, header.hostname AS hostname, "
    "asset.rawUrl AS rawUrl, asset.companyName AS companyName, deliveryMedium, assetClass, "
    "tuneStatus, statusMessage, latency"
)
PROFILE_ATTRS = ", ".join(f'p."{c}"' for c, _ in schemas.PROFILE_LAYOUT if c != "RECEIVER_ID")
ENRICHED_CTE = (
    f"dlt AS (SELECT DISTINCT {FLAT} FROM tune_events WHERE {LIVE}), "
    f"enriched AS (SELECT DISTINCT t.*, {PROFILE_ATTRS} FROM dlt t JOIN profiles p ON t.receiverId = p.RECEIVER_ID)"
)

LOAD_ACCOUNTS = _with(CLASSIFIED["account_lines"]) + f"SELECT {_cols(schemas.ACCOUNT_LAYOUT)} FROM account_lines_cls WHERE status = 'loaded'"
LOAD_DEVICE_ACCOUNTS = _with(CLASSIFIED["device_account_lines"]) + f"SELECT {_cols(schemas.DEVICE_ACCOUNT_LAYOUT)} FROM device_account_lines_cls WHERE status = 'loaded'"
LOAD_PROFILES = PROFILES + "SELECT * FROM profiles"
LOAD_ATTRIBUTES = _with(CLASSIFIED["attribute_lines"]) + f"SELECT {_cols(schemas.ATTRIBUTE_LAYOUT)} FROM attribute_lines_cls WHERE status = 'loaded'"
LOAD_EXCLUSIONS = _with(CLASSIFIED["exclusion_lines"]) + "SELECT RECEIVER_ID FROM exclusion_lines_cls WHERE status = 'loaded'"
LOAD_TELEMETRY_DAY = (
    _with(CLASSIFIED["telemetry_lines"]).replace(
        "FROM telemetry_lines)", f"FROM telemetry_lines WHERE contains(file_name, '{DEFAULT_DAY.replace('-', '/')}'))", 1
    )
    + f"SELECT {_cols(schemas.TELEMETRY_LAYOUT)} FROM telemetry_lines_cls WHERE status = 'loaded'"
)

LIVE_IP_TUNES = f"SELECT * FROM tune_events WHERE {LIVE}"
FLAT_TUNES = f"SELECT {FLAT} FROM tune_events"
DISTINCT_LIVE_TUNES = f"SELECT DISTINCT {FLAT} FROM tune_events WHERE {LIVE}"
TUNE_EVENTS_FOR_DAY = (
    f"SELECT * FROM tune_events WHERE CAST(timezone('UTC', received_at) AS DATE) = DATE '{DEFAULT_DAY}'"
)
ENRICHED_TUNES = PROFILES.rstrip() + ", " + ENRICHED_CTE + " SELECT * FROM enriched"
ENRICHED_ROW_COUNT = PROFILES.rstrip() + ", " + ENRICHED_CTE + " SELECT count(*) AS n FROM enriched"

DAY = "CAST(timezone('UTC', received_at) AS DATE)"

DAILY_ACTIVE_RECEIVERS = (
    f"SELECT {DAY} AS day, count(DISTINCT device.receiverId) AS n_receivers, "
    f"count(DISTINCT CASE WHEN {LIVE} THEN device.receiverId END) AS n_live_receivers "
    "FROM tune_events GROUP BY 1"
)
TOP_RECEIVERS_DAILY = (
    f"SELECT day, CAST(rank AS INTEGER) AS rank, receiverId, n_records FROM ("
    f"SELECT {DAY} AS day, device.receiverId AS receiverId, count(*) AS n_records, "
    f"row_number() OVER (PARTITION BY {DAY} ORDER BY count(*) DESC, device.receiverId) AS rank "
    "FROM tune_events WHERE device.receiverId IS NOT NULL GROUP BY 1, 2) WHERE rank <= 10"
)
CHANNEL_VIEWING_SHARE = (
    f"WITH b AS (SELECT {DAY} AS day, asset.companyName AS companyName, header.uuid AS uuid "
    f"FROM tune_events WHERE {LIVE} AND header.uuid IS NOT NULL), "
    "d AS (SELECT day, count(DISTINCT uuid) AS t FROM b GROUP BY day) "
    "SELECT b.day, companyName, count(DISTINCT uuid) AS n_events, count(DISTINCT uuid) / max(t) AS share "
    "FROM b JOIN d USING (day) GROUP BY b.day, companyName"
)
HOURLY_LIVE_TUNES = (
    "SELECT date_trunc('hour', timezone('UTC', header.timestamp)) AS hour, "
    "count(DISTINCT header.uuid) AS n_events, count(DISTINCT device.receiverId) AS n_receivers "
    f"FROM tune_events WHERE {LIVE} AND header.uuid IS NOT NULL AND header.timestamp IS NOT NULL GROUP BY 1"
)
RECEIVER_SESSIONS = (
    "WITH e AS (SELECT DISTINCT device.receiverId AS r, header.uuid AS u, header.timestamp AS ts FROM tune_events "
    "WHERE device.receiverId IS NOT NULL AND header.uuid IS NOT NULL AND header.timestamp IS NOT NULL), "
    "g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw "
    "FROM e WINDOW w AS (PARTITION BY r ORDER BY ts)), "
    "s AS (SELECT *, sum(nw) OVER (PARTITION BY r ORDER BY ts, u ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT r AS receiverId, timezone('UTC', min(ts)) AS session_start, timezone('UTC', max(ts)) AS session_end, "
    "count(DISTINCT u) AS n_events FROM s GROUP BY r, sid"
)
FIRMWARE_UPGRADES = (
    "WITH e AS (SELECT DISTINCT device.receiverId AS r, header.timestamp AS ts, device.firmwareVersion AS v "
    "FROM tune_events WHERE device.receiverId IS NOT NULL AND header.timestamp IS NOT NULL "
    "AND device.firmwareVersion IS NOT NULL), "
    "l AS (SELECT *, lag(v) OVER (PARTITION BY r ORDER BY ts, v) AS pv FROM e) "
    "SELECT r AS receiverId, timezone('UTC', ts) AS changed_at, pv AS from_version, v AS to_version "
    "FROM l WHERE pv IS NOT NULL AND pv <> v"
)
RECEIVER_IP_CHURN = (
    f"SELECT {DAY} AS day, device.receiverId AS receiverId, count(DISTINCT device.ipAddress) AS n_ips "
    "FROM tune_events WHERE device.receiverId IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT device.ipAddress) >= 2"
)
LATE_EVENT_REPORT = (
    f"SELECT {DAY} AS day, CASE WHEN header.timestamp IS NULL THEN 'unknown' "
    "WHEN received_at < header.timestamp THEN 'future' "
    "WHEN received_at - header.timestamp < INTERVAL 1 MINUTE THEN 'on_time' "
    "WHEN received_at - header.timestamp < INTERVAL 1 HOUR THEN 'minutes' "
    "WHEN received_at - header.timestamp < INTERVAL 24 HOUR THEN 'hours' ELSE 'days' END AS bucket, "
    "count(*) AS n FROM tune_events GROUP BY 1, 2"
)
DUPLICATE_DELIVERIES = (
    f"WITH f AS (SELECT header.uuid AS u, min(received_at) AS m FROM tune_events WHERE header.uuid IS NOT NULL GROUP BY 1), "
    f"r AS (SELECT {DAY} AS day, header.uuid AS u, received_at FROM tune_events), "
    f"dd AS (SELECT {DAY} AS day, count(*) AS nd FROM (SELECT DISTINCT * FROM tune_events) GROUP BY 1) "
    "SELECT r.day, count(*) AS n_rows, count(DISTINCT r.u) AS n_events, "
    "count(*) - max(dd.nd) AS n_exact_repeats, "
    "count(*) FILTER (WHERE f.m IS NOT NULL AND r.received_at > f.m) AS n_late_redeliveries "
    "FROM r LEFT JOIN f ON r.u = f.u JOIN dd ON dd.day = r.day GROUP BY r.day"
)
TUNE_FAILURE_RATES = (
    "WITH g AS (SELECT device.deviceType AS deviceType, device.firmwareVersion AS firmwareVersion, header.uuid AS u, "
    "max(CASE WHEN tuneStatus IN ('FAILURE', 'TIMEOUT') THEN 1 ELSE 0 END) AS f "
    "FROM tune_events WHERE header.uuid IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT deviceType, firmwareVersion, count(*) AS n_events, sum(f) AS n_failed, sum(f) / count(*) AS failure_rate "
    "FROM g GROUP BY 1, 2"
)
TEST_VS_CUSTOMER_TUNE_STATS = PROFILES + (
    ", fl AS (SELECT DISTINCT RECEIVER_ID, test_flag FROM profiles), "
    f"ev AS (SELECT * FROM tune_events WHERE {LIVE} AND header.uuid IS NOT NULL) "
    "SELECT test_flag, count(DISTINCT device.receiverId) AS n_receivers, count(DISTINCT header.uuid) AS n_events, "
    "count(DISTINCT CASE WHEN tuneStatus IN ('FAILURE','TIMEOUT') THEN header.uuid END) AS n_failed, "
    "avg(CASE WHEN latency >= 0 THEN latency END) AS avg_latency "
    "FROM ev JOIN fl ON ev.device.receiverId = fl.RECEIVER_ID GROUP BY test_flag"
)
TOP_CHANNELS_BY_STATE = PROFILES + (
    f", ev AS (SELECT * FROM tune_events WHERE {LIVE} AND header.uuid IS NOT NULL AND asset.companyName IS NOT NULL), "
    "c AS (SELECT p.STATE, ev.asset.companyName AS companyName, count(DISTINCT ev.header.uuid) AS n_events "
    "FROM ev JOIN profiles p ON ev.device.receiverId = p.RECEIVER_ID GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY STATE ORDER BY n_events DESC, companyName) AS rk FROM c) "
    "SELECT STATE, CAST(rk AS INTEGER) AS rank, companyName, n_events FROM r WHERE rk <= 5"
)
TUNES_BY_STATE_CITY_ROLLUP = PROFILES.rstrip() + ", " + ENRICHED_CTE + (
    " SELECT CASE grouping(STATE, City) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level, "
    "STATE, City, count(*) AS n_rows, count(DISTINCT receiverId) AS n_receivers "
    "FROM enriched GROUP BY ROLLUP (STATE, City)"
)
RECEIVERS_WITHOUT_PROFILE = PROFILES + (
    f"SELECT device.receiverId AS receiverId, count(*) AS n_records, count(DISTINCT header.uuid) AS n_events "
    f"FROM tune_events WHERE {LIVE} AND device.receiverId IS NOT NULL "
    "AND device.receiverId NOT IN (SELECT RECEIVER_ID FROM profiles WHERE RECEIVER_ID IS NOT NULL) GROUP BY 1"
)
PROFILES_WITHOUT_TUNES = PROFILES + (
    "SELECT RECEIVER_ID, count(*) AS n_profile_rows FROM profiles WHERE RECEIVER_ID NOT IN "
    "(SELECT device.receiverId FROM tune_events WHERE device.receiverId IS NOT NULL) GROUP BY 1"
)
ORPHAN_DEVICE_LINKS = _with(
    CLASSIFIED["device_account_lines"], CLASSIFIED["account_lines"],
    _loaded("device_account_lines", "dmap"), _loaded("account_lines", "accts"),
) + "SELECT * FROM dmap WHERE ACCOUNT_NUMBER NOT IN (SELECT ACCOUNT_NUMBER FROM accts)"
_DMAP = _with(CLASSIFIED["device_account_lines"], _loaded("device_account_lines", "dmap"))
RECEIVERS_WITH_MANY_ACCOUNTS = _DMAP + (
    "SELECT RECEIVER_ID, count(DISTINCT ACCOUNT_NUMBER) AS n_accounts, "
    "list_sort(list(DISTINCT ACCOUNT_NUMBER)) AS accounts FROM dmap GROUP BY 1 HAVING count(DISTINCT ACCOUNT_NUMBER) >= 2"
)
RECEIVERS_PER_ACCOUNT = _DMAP + (
    "SELECT k, count(*) AS n_accounts FROM (SELECT ACCOUNT_NUMBER, count(DISTINCT RECEIVER_ID) AS k FROM dmap GROUP BY 1) GROUP BY k"
)
PROFILE_CONFLICTS = PROFILES + (
    ", v AS (SELECT *, count(*) AS c FROM profiles GROUP BY ALL) "
    "SELECT RECEIVER_ID, sum(c)::BIGINT AS n_rows, count(*) AS n_versions, "
    "(bool_or(test_flag = '0') AND bool_or(test_flag = '1')) IS TRUE AS flag_conflict "
    "FROM v GROUP BY 1 HAVING count(*) >= 2"
)
EXCLUSION_DUPLICATES = _with(CLASSIFIED["exclusion_lines"], _loaded("exclusion_lines", "ex")) + (
    "SELECT RECEIVER_ID, count(*) AS n FROM ex GROUP BY 1 HAVING count(*) >= 2"
)
_TELE_ALL = _with(CLASSIFIED["telemetry_lines"], _loaded("telemetry_lines", "tele"))
TELEMETRY_DAILY_SUMMARY = _with(CLASSIFIED["telemetry_lines"]) + (
    "SELECT day, StbType, Make, count(*) AS n_lines, count(*) FILTER (WHERE tuneSuccess = 1) AS n_success, "
    "avg(TotalStartupTime) FILTER (WHERE NOT isnan(TotalStartupTime)) AS avg_startup, "
    "max(TotalStartupTime) FILTER (WHERE NOT isnan(TotalStartupTime)) AS max_startup "
    "FROM telemetry_lines_cls WHERE status = 'loaded' GROUP BY 1, 2, 3"
)
TELEMETRY_STARTUP_BY_STATE = _with(
    CLASSIFIED["telemetry_lines"], _loaded("telemetry_lines", "tele"),
    CLASSIFIED["profile_lines"], _loaded("profile_lines", "profiles"),
) + (
    ", tr AS (SELECT DISTINCT RECEIVER_ID, STATE, test_flag FROM profiles) "
    "SELECT STATE, test_flag, count(*) AS n_lines, avg(TotalStartupTime) FILTER (WHERE NOT isnan(TotalStartupTime)) AS avg_startup "
    "FROM tele JOIN tr ON tele.receiverId = tr.RECEIVER_ID GROUP BY 1, 2"
)
TELEMETRY_UNMATCHED_RECEIVERS = _with(
    CLASSIFIED["telemetry_lines"], _loaded("telemetry_lines", "tele"),
    CLASSIFIED["profile_lines"], _loaded("profile_lines", "profiles"),
) + (
    " SELECT receiverId, CASE WHEN upper(regexp_replace(receiverId, '^\\s+|\\s+$', '', 'g')) IN "
    "(SELECT upper(regexp_replace(RECEIVER_ID, '^\\s+|\\s+$', '', 'g')) FROM profiles) THEN 'normalized' ELSE 'unknown' END AS match_kind, "
    "count(*) AS n_lines FROM tele WHERE receiverId NOT IN (SELECT RECEIVER_ID FROM profiles) GROUP BY 1"
)
TEST_FLAG_AGREEMENT = _with(
    CLASSIFIED["telemetry_lines"], _loaded("telemetry_lines", "tele"),
    CLASSIFIED["profile_lines"], _loaded("profile_lines", "profiles"),
    CLASSIFIED["exclusion_lines"], _loaded("exclusion_lines", "ex"),
) + (
    ", pr AS (SELECT RECEIVER_ID, max(test_flag) AS profile_flag FROM profiles GROUP BY 1), "
    "tf AS (SELECT receiverId, CASE WHEN 2 * count(*) FILTER (WHERE lower(isTestDevice) = 'true') > count(*) "
    "THEN 'true' ELSE 'false' END AS telemetry_flag FROM tele GROUP BY 1) "
    "SELECT profile_flag, RECEIVER_ID IN (SELECT RECEIVER_ID FROM ex) AS excluded, telemetry_flag, count(*) AS n_receivers "
    "FROM pr LEFT JOIN tf ON pr.RECEIVER_ID = tf.receiverId GROUP BY 1, 2, 3"
)
TELEMETRY_REPEATED_LINES = (
    "WITH s AS (SELECT *, CAST(strptime(regexp_extract(file_name, '([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS day FROM telemetry_lines), "
    "h AS (SELECT day, arg_min(line, file_name) AS h FROM s WHERE line_no = 1 GROUP BY day) "
    "SELECT s.day, line, count(*) AS n FROM s LEFT JOIN h ON s.day = h.day WHERE line <> '' AND line IS DISTINCT FROM h.h "
    "GROUP BY 1, 2 HAVING count(*) >= 2"
)

_LINE_TABLES = [
    ("account_lines", "|"), ("device_account_lines", "|"), ("profile_lines", ","),
    ("attribute_lines", ","), ("exclusion_lines", ","), ("telemetry_lines", ","),
]
EXTRACT_LINE_INVENTORY = " UNION ALL ".join(
    f"SELECT '{t}' AS extract, l.file_name, count(*) AS n_lines, count(*) FILTER (WHERE length(line) = 0) AS n_empty, "
    f"sum(length(line))::BIGINT AS n_chars, count(*) FILTER (WHERE line = f.first) AS n_header_copies FROM {t} l "
    f"LEFT JOIN (SELECT file_name, min(line) AS first FROM {t} WHERE line_no = 1 GROUP BY 1) f USING (file_name) GROUP BY l.file_name"
    for t, _ in _LINE_TABLES
)
def _not_header(table: str) -> str:
    """The lines of ``table`` that aren't its header; telemetry has one for each dated folder."""
    day = "regexp_extract(file_name, '(^|/)[0-9]{4}/[0-9]{2}/[0-9]{2}/')" if table == "telemetry_lines" else "''"
    return (
        f"(SELECT l.* FROM (SELECT *, {day} AS day FROM {table}) l LEFT JOIN (SELECT {day} AS day, arg_min(line, file_name) AS header "
        f"FROM {table} WHERE line_no = 1 GROUP BY 1) h USING (day) WHERE line IS DISTINCT FROM header)"
    )


HEADER_FREE_LINES = " UNION ALL ".join(
    f"SELECT '{t}' AS extract, file_name, line_no, line FROM {_not_header(t)}"
    for t, _ in _LINE_TABLES if t != "account_lines"
)
DELIMITED_FIELDS = " UNION ALL ".join(
    f"SELECT '{t}' AS extract, file_name, line_no, len({_split('line', s)}) AS n_fields, {_split('line', s)} AS fields FROM {t}"
    for t, s in _LINE_TABLES
)
GUARD_REJECTED_LINES = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS extract, file_name, line_no, len({_split('line', s)}) AS n_fields FROM {_not_header(t)}) "
    f"WHERE n_fields < {g}"
    for t, s, g in [("device_account_lines", "|", 4), ("profile_lines", ",", 16), ("telemetry_lines", ",", 13)]
)
UNPARSEABLE_LINES = " UNION ALL ".join(
    f"(WITH {CLASSIFIED[t]} SELECT '{t}' AS extract, file_name, line_no, n_fields, first_bad AS bad_column "
    f"FROM {t}_cls WHERE status = 'quarantined')"
    for t, _ in _LINE_TABLES
)
EXTRACT_INGEST_REPORT = " UNION ALL ".join(
    f"(WITH {CLASSIFIED[t]} SELECT '{t}' AS extract, count(*) AS n_lines, "
    "count(*) FILTER (WHERE status = 'header') AS n_header, count(*) FILTER (WHERE status = 'guarded') AS n_guarded, "
    "count(*) FILTER (WHERE status = 'quarantined') AS n_quarantined, count(*) FILTER (WHERE status = 'loaded') AS n_loaded "
    f"FROM {t}_cls)"
    for t, _ in _LINE_TABLES
)
LINKED_PROFILES = _with(
    CLASSIFIED["attribute_lines"], _loaded("attribute_lines", "attrs"),
    CLASSIFIED["device_account_lines"], _loaded("device_account_lines", "dmap"),
) + (
    "SELECT a.ACCOUNT_NUMBER, d.RECEIVER_ID, "
    + ", ".join(f'a."{c}"' for c, _ in schemas.ATTRIBUTE_LAYOUT if c != "ACCOUNT_NUMBER")
    + " FROM attrs a JOIN dmap d ON a.ACCOUNT_NUMBER = d.ACCOUNT_NUMBER "
    "WHERE d.RECEIVER_ID IN (SELECT device.receiverId FROM tune_events WHERE device.receiverId IS NOT NULL)"
)
FLAGGED_PROFILES = _with(
    CLASSIFIED["profile_lines"], _loaded("profile_lines", "profiles"),
    CLASSIFIED["exclusion_lines"], _loaded("exclusion_lines", "ex"),
) + (
    "SELECT "
    + ", ".join(f'"{c}"' for c, _ in schemas.PROFILE_LAYOUT if c != "test_flag")
    + ", CASE WHEN RECEIVER_ID IN (SELECT RECEIVER_ID FROM ex) THEN '1' ELSE '0' END AS test_flag FROM profiles"
)


def _first_set() -> dict[str, str]:
    return {
        "load_accounts": LOAD_ACCOUNTS,
        "load_device_accounts": LOAD_DEVICE_ACCOUNTS,
        "load_profiles": LOAD_PROFILES,
        "load_attributes": LOAD_ATTRIBUTES,
        "load_exclusions": LOAD_EXCLUSIONS,
        "load_telemetry": LOAD_TELEMETRY_DAY,
        "live_ip_tunes": LIVE_IP_TUNES,
        "flat_tunes": FLAT_TUNES,
        "distinct_live_tunes": DISTINCT_LIVE_TUNES,
        "tune_events_for_day": TUNE_EVENTS_FOR_DAY,
        "enriched_tunes": ENRICHED_TUNES,
        "enriched_row_count": ENRICHED_ROW_COUNT,
        "daily_active_receivers": DAILY_ACTIVE_RECEIVERS,
        "top_receivers_daily": TOP_RECEIVERS_DAILY,
        "channel_viewing_share": CHANNEL_VIEWING_SHARE,
        "hourly_live_tunes": HOURLY_LIVE_TUNES,
        "receiver_sessions": RECEIVER_SESSIONS,
        "firmware_upgrades": FIRMWARE_UPGRADES,
        "receiver_ip_churn": RECEIVER_IP_CHURN,
        "late_event_report": LATE_EVENT_REPORT,
        "duplicate_deliveries": DUPLICATE_DELIVERIES,
        "tune_failure_rates": TUNE_FAILURE_RATES,
        "test_vs_customer_tune_stats": TEST_VS_CUSTOMER_TUNE_STATS,
        "top_channels_by_state": TOP_CHANNELS_BY_STATE,
        "tunes_by_state_city_rollup": TUNES_BY_STATE_CITY_ROLLUP,
        "receivers_without_profile": RECEIVERS_WITHOUT_PROFILE,
        "profiles_without_tunes": PROFILES_WITHOUT_TUNES,
        "orphan_device_links": ORPHAN_DEVICE_LINKS,
        "receivers_with_many_accounts": RECEIVERS_WITH_MANY_ACCOUNTS,
        "receivers_per_account": RECEIVERS_PER_ACCOUNT,
        "profile_conflicts": PROFILE_CONFLICTS,
        "exclusion_duplicates": EXCLUSION_DUPLICATES,
        "telemetry_daily_summary": TELEMETRY_DAILY_SUMMARY,
        "telemetry_startup_by_state": TELEMETRY_STARTUP_BY_STATE,
        "telemetry_unmatched_receivers": TELEMETRY_UNMATCHED_RECEIVERS,
        "test_flag_agreement": TEST_FLAG_AGREEMENT,
        "telemetry_repeated_lines": TELEMETRY_REPEATED_LINES,
        "extract_line_inventory": EXTRACT_LINE_INVENTORY,
        "header_free_lines": HEADER_FREE_LINES,
        "delimited_fields": DELIMITED_FIELDS,
        "guard_rejected_lines": GUARD_REJECTED_LINES,
        "unparseable_lines": UNPARSEABLE_LINES,
        "extract_ingest_report": EXTRACT_INGEST_REPORT,
        "linked_profiles": LINKED_PROFILES,
        "flagged_profiles": FLAGGED_PROFILES,
    }


# Jobs added after the first set: daily, model input and keyed tables.
_DAY_PRED = f"CAST(timezone('UTC', received_at) AS DATE) = DATE '{DEFAULT_DAY}'"
DAILY_LIVE_TUNE_EXPORT = PROFILES.rstrip() + ", " + ENRICHED_CTE.replace(
    f"WHERE {LIVE})", f"WHERE {LIVE} AND {_DAY_PRED})", 1
) + " SELECT * FROM enriched"
ENRICHED_PREVIEW = PROFILES.rstrip() + ", " + ENRICHED_CTE + (
    " SELECT * FROM enriched ORDER BY " + ", ".join(
        f"{i} ASC NULLS FIRST" for i in range(1, 32)
    ) + " LIMIT 1000"
)
_TEXT_MODEL = ["deviceType", "companyName", "tuneStatus", "statusMessage", "STATE", "City",
               "ethnic_roll_up", "Dwell_type"]
_MODEL_COLS = ["deviceType", "companyName", "tuneStatus", "statusMessage", "latency", "STATE", "City",
               "Courtesy_ind", "ethnic_roll_up", "Total_Payment", "Dwell_type", "Number_of_adults_unit",
               "demo_fiber"]
MODEL_SELECT = "TRY_CAST(test_flag AS DOUBLE) AS label, " + ", ".join(
    f"NULLIF({c}, '') AS {c}" if c in _TEXT_MODEL else c for c in _MODEL_COLS
)
MODEL_INPUT_ROWS = PROFILES.rstrip() + ", " + ENRICHED_CTE + f" SELECT {MODEL_SELECT} FROM enriched"
_CATEGORICAL = ["deviceType", "tuneStatus", "statusMessage", "STATE", "City", "ethnic_roll_up", "Dwell_type"]
CATEGORY_INDEXES = PROFILES.rstrip() + ", " + ENRICHED_CTE + f", mi AS (SELECT {MODEL_SELECT} FROM enriched), " + (
    "c AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {f} AS value, count(*) AS n FROM mi WHERE {f} IS NOT NULL GROUP BY 2"
        for f in _CATEGORICAL
    ) + ") SELECT feature, value, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS idx FROM c"
)
PROFILE_ASSEMBLY = _with(
    CLASSIFIED["attribute_lines"], _loaded("attribute_lines", "attrs"),
    CLASSIFIED["device_account_lines"], _loaded("device_account_lines", "dmap"),
    CLASSIFIED["exclusion_lines"], _loaded("exclusion_lines", "ex"),
) + (
    "SELECT a.ACCOUNT_NUMBER, d.RECEIVER_ID, "
    + ", ".join(f'a."{c}"' for c, _ in schemas.ATTRIBUTE_LAYOUT if c != "ACCOUNT_NUMBER")
    + ", CASE WHEN d.RECEIVER_ID IN (SELECT RECEIVER_ID FROM ex) THEN '1' ELSE '0' END AS test_flag "
    "FROM attrs a JOIN dmap d ON a.ACCOUNT_NUMBER = d.ACCOUNT_NUMBER "
    f"WHERE d.RECEIVER_ID IN (SELECT device.receiverId FROM tune_events WHERE device.receiverId IS NOT NULL AND {_DAY_PRED})"
)
PROFILE_LATEST = _with(CLASSIFIED["profile_lines"]) + (
    f"SELECT {_cols(schemas.PROFILE_LAYOUT)} FROM (SELECT *, row_number() OVER (PARTITION BY RECEIVER_ID "
    "ORDER BY file_name DESC, line_no DESC) AS rk FROM profile_lines_cls WHERE status = 'loaded') WHERE rk = 1"
)
RECEIVER_REGISTRY_UPSERT = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY device.receiverId ORDER BY header.timestamp DESC NULLS LAST, "
    "received_at DESC NULLS LAST, header.uuid DESC NULLS LAST) AS rk FROM tune_events WHERE device.receiverId IS NOT NULL), "
    "s AS (SELECT device.receiverId AS rid, min(header.timestamp) AS fs, max(header.timestamp) AS ls, "
    "count(DISTINCT header.uuid) AS n FROM tune_events WHERE device.receiverId IS NOT NULL GROUP BY 1) "
    "SELECT r.device.receiverId AS receiverId, r.device.macAddress AS macAddress, r.device.deviceType AS deviceType, "
    "r.device.partner AS partner, r.device.ipAddress AS ipAddress, r.device.firmwareVersion AS firmwareVersion, "
    "timezone('UTC', s.fs) AS first_seen, timezone('UTC', s.ls) AS last_seen, s.n AS n_events "
    "FROM r JOIN s ON r.device.receiverId = s.rid WHERE rk = 1"
)
TUNE_EVENTS_HOURLY_LAYOUT = (
    "SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, CAST(hour(timezone('UTC', received_at)) AS INTEGER) AS hour, "
    "count(*) AS n FROM tune_events GROUP BY 1, 2"
)

_MORE = {
    "daily_live_tune_export": DAILY_LIVE_TUNE_EXPORT,
    "enriched_preview": ENRICHED_PREVIEW,
    "model_input_rows": MODEL_INPUT_ROWS,
    "category_indexes": CATEGORY_INDEXES,
    "profile_assembly": PROFILE_ASSEMBLY,
    "profile_latest": PROFILE_LATEST,
    "receiver_registry_upsert": RECEIVER_REGISTRY_UPSERT,
    "tune_events_hourly_layout": TUNE_EVENTS_HOURLY_LAYOUT,
}


def all_reference_sql() -> dict[str, str]:
    """Reference SQL by job name, of all jobs that have it."""
    from tunescope.plans.viewing_sql import VIEWING_SQL

    return {**_first_set(), **_MORE, **VIEWING_SQL}
