-- Stateless controller terms of every acting window, in float32.
WITH RECURSIVE
-- include: decoded_records
-- include: controller_walk
SELECT t.host, t.window_start, s.mem_free, t.used_f, t.util, a.pressure,
       CAST(trunc(((CAST(0.5 AS REAL) * t.used_f) * (t.util - CAST(0.95 AS REAL))) / CAST(0.95 AS REAL)) AS BIGINT) AS delta,
       CAST(a.k AS INTEGER) AS k
FROM terms t
JOIN acting a USING (host, window_start)
JOIN snapshots s USING (host, window_start)
