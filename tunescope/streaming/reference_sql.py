"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

Each states what a stream's output holds once the whole input has streamed, over the
stored tables registered as views under their names.
"""

from tunescope.plans.reference_sql import CLASSIFIED, ENRICHED_TUNES, _with
from tunescope.schemas import TELEMETRY_LAYOUT

LIVE = "deliveryMedium = 'IP' AND assetClass = 'LINEAR_TV'"

TUNE_EVENT_STREAM_INGEST_KEYS = (
    "SELECT header.uuid AS uuid, min(received_at) AS received_at FROM tune_events "
    "WHERE header.uuid IS NOT NULL GROUP BY 1"
)
HOURLY_LIVE_TUNES_STREAM = (
    "WITH r AS (SELECT received_at, max(header.timestamp) AS mx FROM tune_events GROUP BY 1), "
    "p AS (SELECT received_at, max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM r), "
    "l AS (SELECT e.*, date_trunc('hour', e.header.timestamp) AS h, p.m FROM tune_events e JOIN p USING (received_at) "
    f"WHERE {LIVE} AND header.uuid IS NOT NULL AND header.timestamp IS NOT NULL), "
    "k AS (SELECT * FROM l WHERE m IS NULL OR h + INTERVAL 1 HOUR > m - INTERVAL 2 HOUR) "
    "SELECT timezone('UTC', h) AS hour, count(DISTINCT header.uuid) AS n_events, "
    "count(*) FILTER (WHERE received_at > h + INTERVAL 1 HOUR) AS n_kept_late FROM k GROUP BY 1"
)
FAILURE_ALERTS_STREAM = (
    "WITH f AS (SELECT time_bucket(INTERVAL 10 MINUTE, timezone('UTC', header.timestamp)) AS window_start, "
    "device.deviceType AS deviceType, header.uuid AS u, "
    "max(CASE WHEN tuneStatus IN ('FAILURE','TIMEOUT') THEN 1 ELSE 0 END) AS failed FROM tune_events "
    "WHERE header.uuid IS NOT NULL AND header.timestamp IS NOT NULL AND device.deviceType IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT window_start, deviceType, count(*) AS n_events, sum(failed) AS n_failed FROM f GROUP BY 1, 2 "
    "HAVING count(*) >= 20 AND sum(failed) >= 0.3 * count(*)"
)
LIVE_TUNE_ENRICHMENT_STREAM = ENRICHED_TUNES
TELEMETRY_INCREMENTAL_LOAD = _with(CLASSIFIED["telemetry_lines"]) + (
    "SELECT " + ", ".join(f'"{c}"' for c, _ in TELEMETRY_LAYOUT) + ", day FROM telemetry_lines_cls WHERE status = 'loaded'"
)


def stream_reference_sql() -> dict[str, str]:
    return {
        "hourly_live_tunes_stream": HOURLY_LIVE_TUNES_STREAM,
        "failure_alerts_stream": FAILURE_ALERTS_STREAM,
        "live_tune_enrichment_stream": LIVE_TUNE_ENRICHMENT_STREAM,
        "telemetry_incremental_load": TELEMETRY_INCREMENTAL_LOAD,
    }
