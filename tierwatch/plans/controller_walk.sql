-- Snapshots, acting windows with float32 controller terms, and the recursive per-host walk.
, snapshots AS (
    SELECT
        host,
        event_time AS window_start,
        arg_max(value, seq) FILTER (WHERE plugin = 'memory' AND type_instance = 'free') AS mem_free,
        arg_max(value, seq) FILTER (WHERE plugin = 'memory' AND type_instance = 'cached') AS mem_cached,
        arg_max(value, seq) FILTER (WHERE plugin = 'df' AND type_instance = 'free') AS disk_free,
        arg_max(value, seq) FILTER (WHERE plugin = 'df' AND type_instance = 'used') AS disk_used
    FROM decoded_records
    GROUP BY host, event_time
),
terms AS (
    SELECT host, window_start, disk_used, used_f, used_f / CAST(135199723520 AS REAL) AS util
    FROM (
        SELECT *, CAST(135199723520 - mem_free AS REAL) AS used_f
        FROM snapshots
        WHERE mem_free IS NOT NULL AND mem_free <> -1 AND disk_used IS NOT NULL AND disk_used <> -1
          AND abs(mem_free - 6759987712) >= 1073741824
    )
),
acting AS (
    SELECT
        host,
        window_start,
        disk_used,
        util >= CAST(0.95 AS REAL) AS pressure,
        CAST(floor(-CAST(trunc(((CAST(0.5 AS REAL) * used_f) * (util - CAST(0.95 AS REAL))) / CAST(0.95 AS REAL)) AS BIGINT) / 536870912.0) AS BIGINT) + 1 AS k,
        row_number() OVER (PARTITION BY host ORDER BY window_start) AS rn
    FROM terms
),
walk AS (
    SELECT host, rn, window_start, pressure, disk_used,
           CAST(64424509440 AS BIGINT) AS size_before,
           least(64424509440, greatest(0, 64424509440 + k * 536870912)) AS size_after
    FROM acting WHERE rn = 1
    UNION ALL
    SELECT a.host, a.rn, a.window_start, a.pressure, a.disk_used,
           w.size_after,
           least(64424509440, greatest(0, w.size_after + a.k * 536870912))
    FROM walk w JOIN acting a ON a.host = w.host AND a.rn = w.rn + 1
)
