"""DuckDB SQL stating what the sensor jobs return, over tables registered as views by name."""

# Readings in UTC, deduplicated readings, the registry, and usable readings.
SENSOR_CTES = """
_r AS (SELECT reading_id, device_id, metric, reading, unit, timezone('UTC', event_time) AS event_time,
              timezone('UTC', received_at) AS received_at FROM sensor_readings),
_dd AS (SELECT * FROM _r QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1),
_dev AS (SELECT device_id, site_code, metric AS reg_metric, unit AS reg_unit, protocol,
                timezone('UTC', retired_at) AS retired_at, min_valid, max_valid FROM devices),
_u AS (SELECT d.*, v.site_code, v.min_valid, v.max_valid FROM _dd d JOIN _dev v ON d.device_id = v.device_id
       WHERE d.reading IS NOT NULL AND NOT isnan(d.reading)
         AND (v.min_valid IS NULL OR d.reading >= v.min_valid) AND (v.max_valid IS NULL OR d.reading <= v.max_valid))
"""
SENSOR_CTE = "WITH " + SENSOR_CTES

DEDUPE_READINGS_SQL = SENSOR_CTE + """
SELECT reading_id, device_id, metric, reading, unit, event_time, received_at FROM _dd
"""

SITE_DAILY_METRICS_SQL = SENSOR_CTE + """
SELECT site_code, CAST(event_time AS DATE) AS event_date, lower(trim(metric)) AS metric, count(*) AS readings,
       avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM _u GROUP BY ALL
"""

SENSOR_SLIDING_AVG_SQL = SENSOR_CTE + """
, _w AS (SELECT device_id, reading, time_bucket(INTERVAL 5 MINUTE, event_time) - k * INTERVAL 5 MINUTE AS window_start
         FROM _u, unnest([0, 1, 2]) AS t(k))
SELECT device_id, window_start, count(*) AS readings, avg(reading) AS avg_reading FROM _w GROUP BY ALL
"""

SILENT_DEVICES_SQL = SENSOR_CTE + """
, _last AS (SELECT device_id, max(event_time) AS last_event_time FROM _r
            WHERE event_time <= TIMESTAMP '2026-10-31 00:00:00' GROUP BY device_id)
SELECT v.device_id, v.site_code, l.last_event_time
FROM _dev v LEFT JOIN _last l ON v.device_id = l.device_id
WHERE (v.retired_at IS NULL OR v.retired_at > TIMESTAMP '2026-10-31 00:00:00')
  AND (l.last_event_time IS NULL OR l.last_event_time < TIMESTAMP '2026-10-31 00:00:00' - INTERVAL 24 HOUR)
"""

DEVICE_SESSIONS_SQL = SENSOR_CTE + """
, _e AS (SELECT device_id, event_time, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS prev FROM _dd),
_f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new_session FROM _e),
_g AS (SELECT *, sum(new_session) OVER (PARTITION BY device_id ORDER BY event_time, new_session DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM _f)
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS readings
FROM _g GROUP BY device_id, sid
"""

READING_SPIKES_SQL = SENSOR_CTE + """
, _s AS (SELECT device_id, CAST(event_time AS DATE) AS day, avg(reading) AS day_mean, stddev_pop(reading) AS day_std
         FROM _u GROUP BY ALL)
SELECT u.reading_id, u.device_id, u.event_time, u.reading, s.day_mean, s.day_std, (u.reading - s.day_mean) / s.day_std AS z
FROM _u u JOIN _s s ON u.device_id = s.device_id AND CAST(u.event_time AS DATE) = s.day
WHERE s.day_std > 0 AND abs(u.reading - s.day_mean) > 4 * s.day_std
"""

DEVICE_DAILY_STATS_SQL = SENSOR_CTE + """
, _raw AS (SELECT device_id, CAST(event_time AS DATE) AS event_date, count(*) AS "rows",
                  count(DISTINCT reading_id) AS distinct_readings, min(event_time) AS first_event,
                  max(event_time) AS last_event FROM _r GROUP BY ALL),
_good AS (SELECT device_id, CAST(event_time AS DATE) AS event_date, count(*) AS usable, min(reading) AS min_reading,
                 max(reading) AS max_reading, avg(reading) AS avg_reading FROM _u GROUP BY ALL)
SELECT r.device_id, r.event_date, r."rows", r.distinct_readings, coalesce(g.usable, 0) AS usable,
       g.min_reading, g.max_reading, g.avg_reading, r.first_event, r.last_event
FROM _raw r LEFT JOIN _good g ON r.device_id = g.device_id AND r.event_date = g.event_date
"""

VALIDATE_READINGS_SQL = SENSOR_CTE + """
SELECT r.reading_id, r.device_id, r.received_at,
       list_filter([
         CASE WHEN v.device_id IS NULL THEN 'unknown_device' END,
         CASE WHEN r.reading IS NULL OR isnan(r.reading) THEN 'missing_reading' END,
         CASE WHEN v.device_id IS NOT NULL AND r.reading IS NOT NULL AND NOT isnan(r.reading)
                   AND ((v.min_valid IS NOT NULL AND r.reading < v.min_valid) OR (v.max_valid IS NOT NULL AND r.reading > v.max_valid))
              THEN 'out_of_range' END,
         CASE WHEN v.device_id IS NOT NULL AND r.event_time >= v.retired_at THEN 'retired_device' END,
         CASE WHEN r.event_time > r.received_at THEN 'future_event' END,
         CASE WHEN v.device_id IS NOT NULL AND r.unit <> v.reg_unit THEN 'unit_mismatch' END], lambda x: x IS NOT NULL) AS reasons,
       len(list_filter([
         CASE WHEN v.device_id IS NULL THEN 'unknown_device' END,
         CASE WHEN r.reading IS NULL OR isnan(r.reading) THEN 'missing_reading' END,
         CASE WHEN v.device_id IS NOT NULL AND r.reading IS NOT NULL AND NOT isnan(r.reading)
                   AND ((v.min_valid IS NOT NULL AND r.reading < v.min_valid) OR (v.max_valid IS NOT NULL AND r.reading > v.max_valid))
              THEN 'out_of_range' END,
         CASE WHEN v.device_id IS NOT NULL AND r.event_time >= v.retired_at THEN 'retired_device' END,
         CASE WHEN r.event_time > r.received_at THEN 'future_event' END,
         CASE WHEN v.device_id IS NOT NULL AND r.unit <> v.reg_unit THEN 'unit_mismatch' END], lambda x: x IS NOT NULL)) = 0 AS is_valid
FROM _r r LEFT JOIN _dev v ON r.device_id = v.device_id
"""

ORPHAN_READINGS_SQL = SENSOR_CTE + """
SELECT device_id, count(*) AS readings, min(event_time) AS first_event, max(event_time) AS last_event
FROM _r WHERE device_id NOT IN (SELECT device_id FROM _dev) GROUP BY device_id
"""

LATE_READING_AUDIT_SQL = SENSOR_CTE + """
SELECT v.site_code, CAST(d.event_time AS DATE) AS event_date, count(*) AS readings,
       count(*) FILTER (WHERE (epoch_us(d.received_at) - epoch_us(d.event_time)) / 1e6 > 600) AS late_readings,
       max((epoch_us(d.received_at) - epoch_us(d.event_time)) / 1e6) AS max_delay_s
FROM _dd d LEFT JOIN _dev v ON d.device_id = v.device_id GROUP BY ALL
"""

ENRICH_READINGS_SQL = SENSOR_CTE + """
SELECT r.reading_id, r.device_id, r.metric, r.reading, r.unit, r.event_time, r.received_at,
       v.site_code, v.reg_metric AS registered_metric, v.reg_unit AS registered_unit, v.protocol
FROM _r r LEFT JOIN _dev v ON r.device_id = v.device_id
"""

IOT_METRICS_SQL = SENSOR_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       device_id, lower(trim(metric)) AS metric,
       count(reading) FILTER (WHERE NOT isnan(reading)) AS readings,
       sum(reading) FILTER (WHERE NOT isnan(reading)) AS sum_reading,
       avg(reading) FILTER (WHERE NOT isnan(reading)) AS avg_reading
FROM _dd GROUP BY ALL
"""

OUT_OF_RANGE_ALERTS_SQL = SENSOR_CTE + """
SELECT r.reading_id, r.device_id, r.event_time, r.reading, v.min_valid, v.max_valid
FROM _r r JOIN _dev v ON r.device_id = v.device_id
WHERE r.reading IS NOT NULL AND NOT isnan(r.reading) AND (r.reading < v.min_valid OR r.reading > v.max_valid)
"""

LAKE_ROWS_SQL = SENSOR_CTE + """
SELECT reading_id, device_id, metric, reading, unit, event_time, received_at, CAST(event_time AS DATE) AS event_date FROM _r
"""

DEVICE_UPTIME_DAILY_SQL = SENSOR_CTE + """
SELECT device_id, CAST(event_time AS DATE) AS event_date,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_time)) AS slots_reporting,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_time)) / 288.0 AS coverage
FROM _r GROUP BY ALL
"""

SILENCE_ALERTS_SQL = SENSOR_CTE + """
, _known AS (SELECT r.device_id, v.site_code, v.retired_at, r.event_time FROM _r r JOIN _dev v ON r.device_id = v.device_id),
_l AS (SELECT *, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS prev FROM _known),
_f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 24 HOUR THEN 1 ELSE 0 END AS new_session FROM _l),
_g AS (SELECT *, sum(new_session) OVER (PARTITION BY device_id ORDER BY event_time, new_session DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM _f),
_s AS (SELECT device_id, any_value(site_code) AS site_code, any_value(retired_at) AS retired_at,
              min(event_time) AS active_since, max(event_time) AS last_event_time,
              max(event_time) + INTERVAL 24 HOUR AS silent_at, count(*) AS readings
       FROM _g GROUP BY device_id, sid),
_wm AS (SELECT max(event_time) - INTERVAL 10 MINUTE AS wm FROM _r)
SELECT device_id, site_code, active_since, last_event_time, silent_at, readings
FROM _s, _wm
WHERE silent_at <= _wm.wm AND (retired_at IS NULL OR retired_at > silent_at)
"""

# Each value is held for up to a day and split at midnight by a join with the days it reaches.
SITE_ENERGY_DAILY_SQL = SENSOR_CTE + """
, _p AS (SELECT * FROM _u WHERE lower(trim(metric)) = 'power'
         QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY reading_id DESC) = 1),
_held AS (SELECT site_code, device_id, reading, event_time AS a,
                 least(lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time), event_time + INTERVAL 1 DAY) AS b,
                 lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) IS NULL AS is_last FROM _p),
_cut AS (SELECT site_code, device_id, CAST(a AS DATE) + k AS day, reading,
                epoch_us(least(b, CAST(CAST(a AS DATE) + k + 1 AS TIMESTAMP))) - epoch_us(greatest(a, CAST(CAST(a AS DATE) + k AS TIMESTAMP))) AS us
         FROM _held, unnest([0, 1]) AS t(k) WHERE NOT is_last)
SELECT site_code, day, count(DISTINCT device_id) AS devices, sum(us) / 3.6e9 AS covered_hours, sum(us * reading) / 3.6e9 AS energy_kwh
FROM _cut WHERE us > 0 GROUP BY site_code, day
"""
