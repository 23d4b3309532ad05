"""Reference SQL (DuckDB dialect) of the jobs on viewing, failures and receiver features.

Each constant is one query over the stored tables, registered as views under their names. It states a
job's result as plainly as SQL can, without regard to speed.
"""

from __future__ import annotations

from itertools import combinations

from tunescope.operators.drivers import ATTRIBUTES
from tunescope.operators.features import PROFILE_FEATURES
from tunescope.operators.registry import DEVICE_ATTRIBUTES
from tunescope.plans.common import DEFAULT_DAY, TRAIN_DAY
from tunescope.plans.model import MODEL_COLUMNS
from tunescope.plans.reference_sql import (
    DAY, DELIMITED_FIELDS, FLAT, LIVE, MODEL_INPUT_ROWS, MODEL_SELECT, PROFILE_ATTRS, PROFILE_LATEST, PROFILES, with_loaded,
)

PLAYBACK_TUNE_MATCH = with_loaded("telemetry_lines", "tele") + f""",
starts AS (SELECT row_number() OVER () AS n, receiverId, TotalStartupTime, tuneSuccess, CASE
    WHEN regexp_full_match(Time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}Z')
        THEN timezone('UTC', TRY_CAST(Time AS TIMESTAMPTZ))
    WHEN regexp_full_match(Time, '[0-9]{{13}}') THEN epoch_ms(CAST(Time AS BIGINT)) END AS start_time FROM tele),
tunes AS (SELECT device.receiverId AS r, timezone('UTC', header.timestamp) AS tune_time, header.uuid AS uuid,
    asset.companyName AS companyName FROM tune_events WHERE {LIVE}),
matched AS (SELECT s.*, uuid, tune_time, companyName, row_number() OVER (PARTITION BY n
    ORDER BY tune_time DESC NULLS LAST, uuid NULLS LAST, companyName NULLS LAST) AS k
    FROM starts s LEFT JOIN tunes t ON t.r = s.receiverId AND t.tune_time <= s.start_time)
SELECT receiverId, start_time, TotalStartupTime, tuneSuccess, uuid, tune_time, companyName FROM matched WHERE k = 1"""

NETWORK_AUDIENCE = with_loaded("exclusion_lines", "ex") + f""",
sent AS (SELECT DISTINCT device.receiverId AS r, epoch_us(header.timestamp) AS t,
    CASE WHEN {LIVE} AND tuneStatus = 'SUCCESS' THEN asset.companyName END AS companyName FROM tune_events
    WHERE device.receiverId IS NOT NULL AND header.timestamp IS NOT NULL
    AND device.receiverId NOT IN (SELECT RECEIVER_ID FROM ex WHERE RECEIVER_ID IS NOT NULL)),
moments AS (SELECT r, t, lead(t) OVER (PARTITION BY r ORDER BY t) AS after FROM (SELECT DISTINCT r, t FROM sent)),
spells AS (SELECT CAST(make_timestamp(t) AS DATE) AS day, companyName, r, t,
    least(coalesce(after, t + 14400000000), t + 14400000000) AS stop
    FROM sent JOIN moments USING (r, t) WHERE companyName IS NOT NULL),
open AS (SELECT a.day, a.companyName, a.t, count(DISTINCT (b.r, b.t)) AS n FROM spells a JOIN spells b
    ON a.day = b.day AND a.companyName = b.companyName AND b.t <= a.t AND b.stop > a.t GROUP BY ALL),
peaks AS (SELECT day, companyName, max(n) AS peak_receivers FROM open GROUP BY ALL)
SELECT day, companyName, count(DISTINCT r) AS n_receivers, sum(stop - t) / 1000000 AS view_seconds,
    any_value(peak_receivers) AS peak_receivers FROM spells JOIN peaks USING (day, companyName) GROUP BY ALL"""

VIEWING_DAY_RESTATEMENT = f"""
WITH first AS (SELECT CAST(timezone('UTC', header.timestamp) AS DATE) AS event_day, asset.companyName AS companyName,
    min(CAST(timezone('UTC', received_at) AS DATE)) AS as_of FROM tune_events
    WHERE {LIVE} AND header.uuid IS NOT NULL AND header.timestamp IS NOT NULL AND received_at IS NOT NULL
    GROUP BY 1, 2, header.uuid),
new AS (SELECT event_day, companyName, as_of, count(*) AS n_new FROM first GROUP BY ALL)
SELECT *, CAST(sum(n_new) OVER (PARTITION BY event_day, companyName ORDER BY as_of) AS BIGINT) AS n_total FROM new"""

_SIDES = [((a, a), ("NULL", "NULL")) for a in ATTRIBUTES] + [((a, a), (b, b)) for a, b in combinations(ATTRIBUTES, 2)]
_NAME = lambda a: "NULL" if a == "NULL" else f"'{a}'"
FAILURE_DRIVERS = """
WITH e AS (SELECT header.uuid AS uuid, device.deviceType AS deviceType, device.firmwareVersion AS firmwareVersion,
    device.partner AS partner, header.hostname AS hostname, asset.companyName AS companyName,
    CASE WHEN contains(asset.rawUrl, '//') THEN regexp_extract(asset.rawUrl, '//([^/]*)', 1) END AS streamHost,
    CASE WHEN tuneStatus IN ('FAILURE', 'TIMEOUT') THEN header.uuid END AS failed
    FROM tune_events WHERE header.uuid IS NOT NULL),
groups AS (""" + " UNION ALL ".join(
    f"SELECT {_NAME(a)} AS attribute_1, {x} AS value_1, {_NAME(b)} AS attribute_2, {y} AS value_2, "
    "count(DISTINCT uuid) AS n_events, count(DISTINCT failed) AS n_failed FROM e GROUP BY ALL" for (a, x), (b, y) in _SIDES
) + """),
every AS (SELECT count(DISTINCT uuid) AS n, count(DISTINCT failed) AS f FROM e)
SELECT groups.*, (n_failed / n_events) / (f / n) AS lift FROM groups, every
WHERE n_events >= 100 AND f > 0 AND 2 * n_failed::HUGEINT * n >= 3 * n_events::HUGEINT * f"""

HOUSEHOLD_VIEWING_RELEASE = PROFILES.rstrip() + f""",
city AS (SELECT * FROM (SELECT DISTINCT STATE, City, Dwell_type FROM profiles) g WHERE 10 <= (SELECT count(DISTINCT ACCOUNT_NUMBER)
    FROM profiles p WHERE (p.STATE, p.City, p.Dwell_type) = (g.STATE, g.City, g.Dwell_type))),
left1 AS (SELECT * FROM profiles p ANTI JOIN city USING (STATE, City, Dwell_type)),
state AS (SELECT STATE, Dwell_type FROM left1 GROUP BY ALL HAVING count(DISTINCT ACCOUNT_NUMBER) >= 10),
left2 AS (SELECT * FROM left1 ANTI JOIN state USING (STATE, Dwell_type)),
rest AS (SELECT Dwell_type FROM left2 GROUP BY ALL HAVING count(DISTINCT ACCOUNT_NUMBER) >= 10),
members AS (SELECT 'city' AS level, STATE, City, Dwell_type, ACCOUNT_NUMBER, RECEIVER_ID FROM profiles SEMI JOIN city USING (STATE, City, Dwell_type)
    UNION ALL SELECT 'state', STATE, NULL, Dwell_type, ACCOUNT_NUMBER, RECEIVER_ID FROM left1 SEMI JOIN state USING (STATE, Dwell_type)
    UNION ALL SELECT 'all', NULL, NULL, Dwell_type, ACCOUNT_NUMBER, RECEIVER_ID FROM left2 SEMI JOIN rest USING (Dwell_type)),
sent AS (SELECT DISTINCT device.receiverId AS RECEIVER_ID, header.uuid AS uuid FROM tune_events WHERE {LIVE})
SELECT level, STATE, City, Dwell_type, count(DISTINCT ACCOUNT_NUMBER) AS n_accounts,
    count(DISTINCT RECEIVER_ID) AS n_receivers, count(DISTINCT uuid) AS n_events
FROM members LEFT JOIN sent USING (RECEIVER_ID) GROUP BY ALL"""

_TEXT = {"deviceType", "companyName", "tuneStatus", "statusMessage", "STATE", "City", "ethnic_roll_up", "Dwell_type"}
FEATURE_STRENGTH = f"WITH mi AS MATERIALIZED ({MODEL_INPUT_ROWS}), m AS (SELECT * FROM mi WHERE label IS NOT NULL AND NOT isnan(label)) " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(sum(n) AS BIGINT) AS n_rows, CASE WHEN min(low) < max(high) THEN "
    f"sum(n * (mean - every) ** 2) / sum(n) / any_value(variance) END AS strength FROM (SELECT count(*) AS n, avg(label) AS mean, "
    f"min(label) AS low, max(label) AS high, (SELECT avg(label) FROM m) AS every, (SELECT var_pop(label) FROM m) AS variance "
    f"FROM m GROUP BY {c})" if c in _TEXT else
    f"SELECT '{c}', count(*), CASE WHEN min(label) < max(label) AND min({c}) < max({c}) THEN corr({c}, label) ** 2 END "
    f"FROM m WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in MODEL_COLUMNS
)

RECEIVER_FEATURE_TABLE = f"""
WITH latest AS ({PROFILE_LATEST}),
tele AS ({with_loaded("telemetry_lines", "every", "day")} SELECT * FROM every WHERE day = DATE '{DEFAULT_DAY}'),
live AS (SELECT device.receiverId AS receiverId, device.deviceType AS deviceType, header.uuid AS uuid, tuneStatus, latency,
    asset.companyName AS companyName FROM tune_events
    WHERE {LIVE} AND CAST(timezone('UTC', received_at) AS DATE) = DATE '{DEFAULT_DAY}'),
types AS (SELECT receiverId, deviceType, row_number() OVER (PARTITION BY receiverId ORDER BY count(*) DESC, deviceType) AS k
    FROM live WHERE deviceType IS NOT NULL GROUP BY 1, 2),
tunes AS (SELECT receiverId, count(DISTINCT uuid) AS n_tunes,
    count(DISTINCT CASE WHEN tuneStatus IN ('FAILURE', 'TIMEOUT') THEN uuid END) AS n_failed,
    count(DISTINCT companyName) AS n_networks, avg(CASE WHEN latency >= 0 THEN latency END) AS avg_latency FROM live GROUP BY 1),
starts AS (SELECT receiverId, count(*) AS n_starts, count(CASE WHEN tuneSuccess = 1 THEN 1 END) AS n_starts_ok,
    avg(CASE WHEN NOT isnan(TotalStartupTime) THEN TotalStartupTime END) AS avg_startup FROM tele GROUP BY 1)
SELECT t.receiverId, y.deviceType, n_tunes, n_failed, n_networks, avg_latency, coalesce(n_starts, 0) AS n_starts,
    coalesce(n_starts_ok, 0) AS n_starts_ok, avg_startup, {", ".join(f"p.{c}" for c in PROFILE_FEATURES)}
FROM tunes t JOIN latest p ON p.RECEIVER_ID = t.receiverId LEFT JOIN types y ON y.receiverId = t.receiverId AND k = 1
LEFT JOIN starts s ON s.receiverId = t.receiverId"""

FAILED_TUNE_OUTCOMES = f"""
WITH t AS (SELECT DISTINCT device.receiverId AS r, asset.companyName AS c, epoch_us(header.timestamp) AS t,
    tuneStatus = 'SUCCESS' AS good FROM tune_events WHERE {LIVE} AND tuneStatus IN ('SUCCESS', 'FAILURE', 'TIMEOUT')
    AND device.receiverId IS NOT NULL AND header.timestamp IS NOT NULL AND asset.companyName IS NOT NULL),
f AS (SELECT r, c, t, lag(t) OVER (PARTITION BY r, c ORDER BY t) AS p FROM t WHERE NOT good),
s AS (SELECT f.*, p IS NULL OR t - p > 1800000000 OR EXISTS (SELECT 1 FROM t g WHERE g.good AND g.r = f.r AND g.t > f.p AND g.t <= f.t)
    AS starts FROM f),
e AS (SELECT r, c, min(t) AS first, max(t) AS last, count(*) AS n FROM (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY r, c ORDER BY t) AS k
    FROM s) GROUP BY r, c, k),
n AS (SELECT e.*, (SELECT min(g.t) FROM t g WHERE g.good AND g.r = e.r AND g.t > e.last AND g.t <= e.last + 1800000000) AS after FROM e)
SELECT r AS receiverId, c AS companyName, make_timestamp(first) AS first_failed, n AS n_failed, CASE WHEN after IS NULL THEN 'left'
    WHEN EXISTS (SELECT 1 FROM t g WHERE g.good AND g.r = n.r AND g.c = n.c AND g.t = n.after) THEN 'recovered' ELSE 'switched' END AS outcome,
    (after - first) / 1000000 AS wait_seconds FROM n"""

RECEIVER_HISTORY = f"""
WITH told AS (SELECT device.receiverId AS receiverId, timezone('UTC', header.timestamp) AS t,
    {", ".join(f"min(device.{c}) AS {c}" for c in DEVICE_ATTRIBUTES)} FROM tune_events
    WHERE device.receiverId IS NOT NULL AND header.timestamp IS NOT NULL GROUP BY 1, 2),
held AS (SELECT receiverId, t, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in DEVICE_ATTRIBUTES)}
    FROM told WINDOW w AS (PARTITION BY receiverId ORDER BY t ROWS UNBOUNDED PRECEDING)),
starts AS (SELECT * FROM held WINDOW w AS (PARTITION BY receiverId ORDER BY t) QUALIFY lag(t) OVER w IS NULL
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in DEVICE_ATTRIBUTES)})
SELECT receiverId, t AS valid_from, lead(t) OVER (PARTITION BY receiverId ORDER BY t) AS valid_to,
    {", ".join(DEVICE_ATTRIBUTES)} FROM starts"""

_INPUT_DAYS = PROFILES.rstrip() + f""",
dlt AS (SELECT DISTINCT {FLAT}, {DAY} AS day FROM tune_events WHERE {LIVE} AND {DAY} >= DATE '{TRAIN_DAY}'),
enriched AS (SELECT DISTINCT t.*, {PROFILE_ATTRS} FROM dlt t JOIN profiles p ON t.receiverId = p.RECEIVER_ID),
mi AS MATERIALIZED (SELECT day, {MODEL_SELECT} FROM enriched),
days AS (SELECT DISTINCT day FROM mi WHERE day > DATE '{TRAIN_DAY}' AND EXISTS (SELECT 1 FROM mi WHERE day = DATE '{TRAIN_DAY}'))"""


def _drift(c: str) -> str:
    """Drift of one feature: by value for text, and by what lies at or below each number."""
    if c in _TEXT:
        share = f"(SELECT count(*) FROM mi WHERE mi.day = {{}} AND mi.{c} IS NOT DISTINCT FROM v.x) / (SELECT count(*) FROM mi WHERE mi.day = {{}})"
        rows, values, total = "TRUE", f"SELECT DISTINCT {c} AS x FROM mi", "sum(abs(a - b)) / 2"
    else:
        rows = f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
        share = f"(SELECT count(*) FILTER ({c} <= v.x) / nullif(count(*), 0) FROM mi WHERE mi.day = {{}} AND {{}} IS NOT NULL AND {rows})"
        values, total = f"SELECT DISTINCT {c} AS x FROM mi WHERE {rows}", "max(abs(a - b))"
    first = f"DATE '{TRAIN_DAY}'"
    return (f"SELECT d.day, '{c}' AS feature, (SELECT count(*) FROM mi WHERE mi.day = d.day AND {rows}) AS n_rows, "
            f"(SELECT {total} FROM (SELECT {share.format('d.day', 'd.day')} AS a, {share.format(first, first)} AS b FROM ({values}) v)) AS drift FROM days d")


MODEL_INPUT_DRIFT = _INPUT_DAYS + " UNION ALL ".join(f" {_drift(c)}" for c in MODEL_COLUMNS)

CLOSED_ACCOUNT_ERASURE = f"""
WITH lines AS MATERIALIZED (SELECT *, list_transform(fields, lambda x: upper(trim(x))) AS ids FROM ({DELIMITED_FIELDS})),
closed AS (SELECT ids[1] AS id FROM lines WHERE extract = 'attribute_lines' AND n_fields >= 16 AND ids[1] <> ''
    GROUP BY 1 HAVING bool_and(list_contains(fields, 'CLOSED'))),
links AS (SELECT ids[1] AS a, ids[4] AS r FROM lines WHERE extract = 'device_account_lines'
    UNION ALL SELECT ids[1], ids[2] FROM lines WHERE extract = 'profile_lines'),
receivers AS (SELECT r AS id FROM links WHERE a <> '' AND r <> '' GROUP BY r HAVING bool_and(a IN (SELECT id FROM closed))),
gone AS (SELECT list(id) AS ids FROM (SELECT id FROM closed UNION SELECT id FROM receivers))
SELECT extract AS source, file_name AS part, count(*) AS n_rows, count(*) FILTER (list_has_any(lines.ids, gone.ids)) AS n_erased
FROM lines, gone GROUP BY 1, 2
UNION ALL SELECT 'tune_events', CAST({DAY} AS VARCHAR), count(*),
    count(*) FILTER (upper(trim(device.receiverId)) IN (SELECT id FROM receivers)) FROM tune_events GROUP BY 2"""

HOME_OR_AREA_FAULTS = f"""
WITH latest AS ({PROFILE_LATEST}),
sent AS (SELECT ACCOUNT_NUMBER, count(DISTINCT header.uuid) AS n_events,
    count(DISTINCT CASE WHEN tuneStatus IN ('FAILURE', 'TIMEOUT') THEN header.uuid END) AS n_failed
    FROM tune_events JOIN latest ON RECEIVER_ID = device.receiverId WHERE {LIVE} AND header.uuid IS NOT NULL GROUP BY 1),
places AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY ACCOUNT_NUMBER ORDER BY RECEIVER_ID) = 1),
a AS MATERIALIZED (SELECT ACCOUNT_NUMBER, n_events, n_failed, n_failed / n_events AS failure_rate, latitude, longitude
    FROM sent JOIN places USING (ACCOUNT_NUMBER) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT a.ACCOUNT_NUMBER, b.ACCOUNT_NUMBER AS other, b.failure_rate AS rate, 2 * 6371 * asin(sqrt(least(1,
    sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2))) AS km
    FROM a JOIN a b ON a.ACCOUNT_NUMBER <> b.ACCOUNT_NUMBER WHERE a.n_failed > 0),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY ACCOUNT_NUMBER ORDER BY km, other) <= 20)
SELECT a.ACCOUNT_NUMBER, any_value(n_events), any_value(n_failed), any_value(failure_rate), avg(rate) AS neighbour_rate,
    max(km) AS radius_km FROM a LEFT JOIN near USING (ACCOUNT_NUMBER) WHERE n_failed > 0 GROUP BY 1"""

VIEWING_SQL = {
    "home_or_area_faults": HOME_OR_AREA_FAULTS,
    "closed_account_erasure": CLOSED_ACCOUNT_ERASURE,
    "model_input_drift": MODEL_INPUT_DRIFT,
    "receiver_history": RECEIVER_HISTORY,
    "failed_tune_outcomes": FAILED_TUNE_OUTCOMES,
    "playback_tune_match": PLAYBACK_TUNE_MATCH,
    "network_audience": NETWORK_AUDIENCE,
    "viewing_day_restatement": VIEWING_DAY_RESTATEMENT,
    "failure_drivers": FAILURE_DRIVERS,
    "household_viewing_release": HOUSEHOLD_VIEWING_RELEASE,
    "feature_strength": FEATURE_STRENGTH,
    "receiver_feature_table": RECEIVER_FEATURE_TABLE,
}
