"""DuckDB SQL stating what the ticket jobs return, over tables registered as views by name.

These are test oracles, written independently of the Spark plans: the test
suite runs both over the same Parquet tables and compares the rows.
"""

# Decoded ticket log as a CTE chain ending in ``_dec``: one row per record with its
# position, log time (naive UTC), the six fields (last duplicate key wins, numbers
# and nested values as JSON text) and the parsed creation time.
DECODED_TICKETS_CTE = r"""
WITH _raw AS (
  SELECT topic AS _topic, "partition" AS _part, "offset" AS _off,
         timezone('UTC', "timestamp") AS _ts, decode(value) AS _s
  FROM ticket_log),
_obj AS (SELECT *, CASE WHEN json_valid(_s) THEN _s END AS _j0 FROM _raw),
_obj2 AS (SELECT _topic, _part, _off, _ts, _s, CASE WHEN json_type(_j0) = 'OBJECT' THEN _j0 END AS _j FROM _obj),
_kv AS (
  SELECT o._topic, o._part, o._off, e.key AS _key, e.id AS _id,
         CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' WHEN e.type = 'NULL' THEN NULL
              ELSE CAST(e.value AS VARCHAR) END AS _v
  FROM _obj2 o, json_each(o._j) e),
_last AS (SELECT _topic, _part, _off, _key, arg_max_null(_v, _id) AS _v FROM _kv GROUP BY ALL),
_dec0 AS (
  SELECT r._topic AS topic, r._part AS "partition", r._off AS "offset", r._ts AS "timestamp",
         max(l._v) FILTER (WHERE l._key = 'ticket_id') AS ticket_id,
         max(l._v) FILTER (WHERE l._key = 'client_id') AS client_id,
         max(l._v) FILTER (WHERE l._key = 'created_at') AS created_at,
         max(l._v) FILTER (WHERE l._key = 'request') AS request,
         max(l._v) FILTER (WHERE l._key = 'request_type') AS request_type,
         max(l._v) FILTER (WHERE l._key = 'priority') AS priority
  FROM _raw r LEFT JOIN _last l ON r._topic = l._topic AND r._part = l._part AND r._off = l._off
  GROUP BY r._topic, r._part, r._off, r._ts),
_dec AS (
  SELECT *,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?')
              THEN try_cast(regexp_replace(created_at, '(Z|\+00:00)$', '') AS TIMESTAMP) END AS event_time,
         CASE request_type WHEN 'billing' THEN 'Billing Team' WHEN 'technical' THEN 'Technical Support'
              WHEN 'account' THEN 'Account Management' ELSE 'General Support' END AS assigned_team
  FROM _dec0)
"""

DECODED_TICKETS_SQL = DECODED_TICKETS_CTE + """
SELECT ticket_id, client_id, created_at, request, request_type, priority FROM _dec
"""

TICKET_METRICS_SQL = DECODED_TICKETS_CTE + """
SELECT count(*) AS total_tickets,
       count(*) FILTER (WHERE request_type = 'billing') AS billing_count,
       count(*) FILTER (WHERE request_type = 'technical') AS technical_count,
       count(*) FILTER (WHERE request_type = 'account') AS account_count,
       count(*) FILTER (WHERE request_type = 'general') AS general_count,
       count(*) FILTER (WHERE priority = 'critical') AS critical_priority_count,
       count(DISTINCT client_id) AS unique_clients
FROM _dec
"""

TICKET_METRICS_EXTENDED_SQL = DECODED_TICKETS_CTE + """
SELECT count(*) AS total_tickets,
       count(*) FILTER (WHERE request_type = 'billing') AS billing_count,
       count(*) FILTER (WHERE request_type = 'technical') AS technical_count,
       count(*) FILTER (WHERE request_type = 'account') AS account_count,
       count(*) FILTER (WHERE request_type = 'general') AS general_count,
       count(*) FILTER (WHERE priority = 'critical') AS critical_priority_count,
       count(DISTINCT client_id) AS unique_clients,
       count(*) FILTER (WHERE priority = 'low') AS low_count,
       count(*) FILTER (WHERE priority = 'medium') AS medium_count,
       count(*) FILTER (WHERE priority = 'high') AS high_count,
       CASE WHEN count(DISTINCT request_type) = 0 THEN NULL
            ELSE CAST(count(*) AS DOUBLE) / count(DISTINCT request_type) END AS avg_per_type
FROM _dec
"""

TICKETS_BY_TYPE_SQL = DECODED_TICKETS_CTE + """
SELECT request_type, count(*) AS count FROM _dec GROUP BY request_type
ORDER BY count DESC, request_type ASC NULLS FIRST
"""

TICKETS_BY_PRIORITY_SQL = DECODED_TICKETS_CTE + """
SELECT priority, count(*) AS count FROM _dec GROUP BY priority
ORDER BY count DESC, priority ASC NULLS FIRST
"""

ROUTED_TICKETS_SQL = DECODED_TICKETS_CTE + """
SELECT ticket_id, client_id, created_at, request, request_type, priority, assigned_team FROM _dec
"""

HIGH_PRIORITY_TICKETS_SQL = DECODED_TICKETS_CTE + """
SELECT ticket_id, client_id, created_at, request, request_type, priority, assigned_team
FROM _dec WHERE priority IN ('high', 'critical')
"""

TYPE_TEAM_COUNTS_SQL = DECODED_TICKETS_CTE + """
SELECT request_type, any_value(assigned_team) AS assigned_team, count(*) AS count
FROM _dec GROUP BY request_type ORDER BY count DESC, request_type ASC NULLS FIRST
"""

TEAM_WORKLOAD_SQL = DECODED_TICKETS_CTE + """
SELECT assigned_team, priority, count(*) AS tickets,
       CAST(sum(count(*)) OVER (PARTITION BY assigned_team) AS BIGINT) AS team_tickets
FROM _dec GROUP BY assigned_team, priority
"""

TOP_CLIENTS_SQL = DECODED_TICKETS_CTE + """
SELECT client_id, count(*) AS tickets,
       CAST(row_number() OVER (ORDER BY count(*) DESC, client_id ASC) AS INTEGER) AS rank
FROM _dec WHERE client_id IS NOT NULL GROUP BY client_id
QUALIFY rank <= 10
"""

TICKET_VOLUME_HOURLY_SQL = DECODED_TICKETS_CTE + """
SELECT date_trunc('hour', event_time) AS hour_start, request_type, count(*) AS tickets
FROM _dec WHERE event_time IS NOT NULL GROUP BY ALL
"""

INGEST_DELAY_STATS_SQL = DECODED_TICKETS_CTE + """
, _d AS (SELECT CAST("timestamp" AS DATE) AS day,
                (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS delay_s
         FROM _dec WHERE event_time IS NOT NULL)
SELECT day, count(*) AS tickets, avg(delay_s) AS avg_delay_s, min(delay_s) AS min_delay_s,
       max(delay_s) AS max_delay_s
FROM _d GROUP BY day
"""

LATE_TICKET_REPORT_SQL = DECODED_TICKETS_CTE + """
SELECT "partition", "offset", ticket_id, created_at, "timestamp",
       (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS delay_s
FROM _dec WHERE event_time IS NOT NULL AND (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 > 3600
"""

LOG_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts
FROM ticket_log GROUP BY topic, "partition"
"""

DUPLICATE_TICKETS_REPORT_SQL = DECODED_TICKETS_CTE + """
SELECT ticket_id, count(*) AS copies,
       count(DISTINCT {'a': ticket_id, 'b': client_id, 'c': created_at, 'd': request,
                       'e': request_type, 'f': priority}) AS versions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM _dec WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) >= 2
"""

TICKET_ROLLUP_SQL = DECODED_TICKETS_CTE + """
SELECT request_type, priority, CAST(GROUPING(request_type, priority) AS INTEGER) AS level, count(*) AS tickets
FROM _dec GROUP BY CUBE (request_type, priority)
"""

CLIENT_TICKET_BURSTS_SQL = DECODED_TICKETS_CTE + """
, _e AS (SELECT client_id, event_time,
                lag(event_time) OVER (PARTITION BY client_id ORDER BY event_time) AS prev
         FROM _dec WHERE client_id IS NOT NULL AND event_time IS NOT NULL),
_f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session FROM _e),
_g AS (SELECT *, sum(new_session) OVER (PARTITION BY client_id ORDER BY event_time, new_session DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM _f)
SELECT client_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS tickets
FROM _g GROUP BY client_id, sid HAVING count(*) >= 3
"""

URGENT_SHARE_DAILY_SQL = DECODED_TICKETS_CTE + """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS tickets,
       count(*) FILTER (WHERE priority IN ('high', 'critical')) AS urgent,
       CAST(count(*) FILTER (WHERE priority IN ('high', 'critical')) AS DOUBLE) / count(*) AS urgent_share
FROM _dec GROUP BY day
"""

LATEST_TICKETS_SQL = DECODED_TICKETS_CTE + """
SELECT "partition", "offset", "timestamp", ticket_id, client_id, created_at, request, request_type, priority
FROM _dec ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 10000
"""

VALIDATE_TICKETS_SQL = DECODED_TICKETS_CTE + """
, _v AS (SELECT "partition", "offset", ticket_id, client_id, created_at, request, request_type, priority,
                list_filter([CASE WHEN NOT coalesce(request_type IN ('billing', 'technical', 'account', 'general'), false)
                                  THEN 'invalid_request_type' END,
                             CASE WHEN NOT coalesce(priority IN ('low', 'medium', 'high', 'critical'), false)
                                  THEN 'invalid_priority' END], lambda x: x IS NOT NULL) AS reasons
         FROM _dec)
SELECT *, len(reasons) = 0 AS is_valid FROM _v
"""

_RAW_OBJECTS_CTE = """
WITH _raw AS (SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(value) AS payload
              FROM ticket_log),
_o AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS _j0 FROM _raw),
_o2 AS (SELECT *, CASE WHEN json_type(_j0) = 'OBJECT' THEN _j0 END AS _j FROM _o),
_m AS (SELECT *, CASE WHEN _j IS NOT NULL THEN
                   list_filter(['ticket_id', 'client_id', 'request', 'request_type', 'priority'],
                               lambda k: NOT list_contains(json_keys(_j), k)) END AS _missing
       FROM _o2)
"""

QUARANTINE_TICKETS_SQL = _RAW_OBJECTS_CTE + """
SELECT "partition", "offset", "timestamp", payload,
       CASE WHEN _j IS NULL THEN 'not_json' ELSE 'missing_keys' END AS reason,
       coalesce(_missing, []::VARCHAR[]) AS missing_keys
FROM _m WHERE _j IS NULL OR len(_missing) > 0
"""

CONFORM_TICKETS_SQL = DECODED_TICKETS_CTE + """
, _keys AS (SELECT _topic, _part, _off,
                   list_filter(['ticket_id', 'client_id', 'request', 'request_type', 'priority'],
                               lambda k: NOT list_contains(json_keys(_j), k)) AS _missing
            FROM _obj2 WHERE _j IS NOT NULL)
SELECT d."partition", d."offset", d.ticket_id, d.client_id,
       coalesce(d.created_at, '1970-01-01T00:00:00') AS created_at, d.request, d.request_type, d.priority
FROM _dec d JOIN _keys k ON d.topic = k._topic AND d."partition" = k._part AND d."offset" = k._off
WHERE len(k._missing) = 0
"""

CHECK_FIELD_RULES_SQL = DECODED_TICKETS_CTE + r"""
, _c AS (SELECT "partition", "offset", ticket_id,
                list_filter([
                  CASE WHEN ticket_id IS NULL THEN 'ticket_id_missing' END,
                  CASE WHEN ticket_id IS NOT NULL AND NOT regexp_full_match(ticket_id,
                       '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'ticket_id_not_uuid' END,
                  CASE WHEN ticket_id IS NOT NULL AND count(*) OVER (PARTITION BY ticket_id) > 1 THEN 'ticket_id_repeated' END,
                  CASE WHEN NOT coalesce(regexp_full_match(client_id, 'CLIENT_[0-9]{4}'), false) THEN 'client_id_format' END,
                  CASE WHEN event_time IS NULL THEN 'created_at_format' END,
                  CASE WHEN length(request) > 500 THEN 'request_too_long' END], lambda x: x IS NOT NULL) AS violations
         FROM _dec)
SELECT * FROM _c WHERE len(violations) > 0
"""

DEDUPE_TICKETS_SQL = DECODED_TICKETS_CTE + """
SELECT "partition", "offset", "timestamp", ticket_id, client_id, created_at, request, request_type, priority
FROM _dec WHERE ticket_id IS NULL
UNION ALL
SELECT "partition", "offset", "timestamp", ticket_id, client_id, created_at, request, request_type, priority
FROM _dec WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY "timestamp", "partition", "offset") = 1
"""

PRIORITY_ESCALATIONS_SQL = DECODED_TICKETS_CTE + """
, _ids AS (SELECT ticket_id, count(*) AS copies,
                  arg_min(priority, ("timestamp", "partition", "offset")) AS first_priority,
                  arg_max(priority, ("timestamp", "partition", "offset")) AS last_priority,
                  min("timestamp") AS first_seen, max("timestamp") AS last_seen
           FROM _dec WHERE ticket_id IS NOT NULL GROUP BY ticket_id)
SELECT ticket_id, copies, first_seen, last_seen, first_priority, last_priority FROM _ids
WHERE copies >= 2
  AND coalesce(list_position(['low', 'medium', 'high', 'critical'], first_priority), 0) > 0
  AND coalesce(list_position(['low', 'medium', 'high', 'critical'], last_priority), 0)
      > list_position(['low', 'medium', 'high', 'critical'], first_priority)
"""

TICKET_TYPE_TREND_SQL = DECODED_TICKETS_CTE + """
, _daily AS (SELECT CAST(event_time AS DATE) AS day, request_type, count(*) AS tickets
             FROM _dec WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT a.day, a.request_type, a.tickets,
       (SELECT sum(b.tickets) FROM _daily b
        WHERE b.request_type IS NOT DISTINCT FROM a.request_type
          AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) / 7.0 AS avg_tickets_7d
FROM _daily a
"""

LOG_RECORDS_SQL = """
SELECT "key", value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM ticket_log
"""

TICKET_COUNT_SQL = """
SELECT count(*) AS tickets FROM ticket_log
"""

# Tickets with a valid creation time, and the changes that resolve or reopen them, in order.
TICKET_HISTORY_CTE = DECODED_TICKETS_CTE + """
, _first AS (SELECT * FROM _dec WHERE ticket_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY "timestamp", "partition", "offset") = 1),
_t AS (SELECT ticket_id, assigned_team, priority, event_time FROM _first WHERE event_time IS NOT NULL),
_c AS (SELECT DISTINCT ticket_id, lower(trim(status)) AS status, timezone('UTC', changed_at) AS changed_at, change_id
       FROM ticket_changes WHERE ticket_id IS NOT NULL AND lower(trim(status)) IN ('resolved', 'reopened'))
"""

# A replay: every ticket against every day, with its last change before the day's end.
TICKET_BACKLOG_DAILY_SQL = TICKET_HISTORY_CTE + """
, _days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM _t),
_change_ends AS (SELECT *, lead(changed_at) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS next_at FROM _c),
_at_end AS (SELECT d.day, t.ticket_id, t.assigned_team, t.event_time,
                   coalesce(max(c.status) FILTER (WHERE c.changed_at < d.day + INTERVAL 1 DAY
                                                  AND (c.next_at IS NULL OR c.next_at >= d.day + INTERVAL 1 DAY)), 'open') AS status
            FROM _days d JOIN _t t ON t.event_time < d.day + INTERVAL 1 DAY LEFT JOIN _change_ends c ON c.ticket_id = t.ticket_id GROUP BY ALL),
_open AS (SELECT day, assigned_team, count(*) AS n, min(event_time) AS oldest FROM _at_end WHERE status <> 'resolved' GROUP BY ALL),
_new AS (SELECT CAST(event_time AS DATE) AS day, assigned_team, count(*) AS n,
                avg(CASE WHEN priority IN ('high', 'critical') THEN 1.0 ELSE 0.0 END) AS share FROM _t GROUP BY ALL)
SELECT coalesce(n.day, o.day) AS day, coalesce(n.assigned_team, o.assigned_team) AS assigned_team, coalesce(n.n, 0) AS opened,
       n.share AS urgent_share, coalesce(o.n, 0) AS open_tickets, o.oldest AS oldest_open
FROM _new n FULL OUTER JOIN _open o ON n.day = o.day AND n.assigned_team = o.assigned_team
"""

# Exact quantiles (the lower of two middle values); the job's own may be off by a bounded number of ranks.
TEAM_RESOLUTION_TIMES_SQL = TICKET_HISTORY_CTE + """
, _solved AS (SELECT t.ticket_id, min((c.changed_at, c.change_id)) AS at FROM _t t JOIN _c c USING (ticket_id)
              WHERE c.status = 'resolved' AND c.changed_at >= t.event_time GROUP BY ALL),
_back AS (SELECT DISTINCT s.ticket_id FROM _solved s JOIN _c c USING (ticket_id)
          WHERE c.status = 'reopened' AND (c.changed_at, c.change_id) > s.at),
_e AS (SELECT t.*, (epoch_us(s.at[1]) - epoch_us(t.event_time)) / 3.6e9 AS hours, b.ticket_id IS NOT NULL AS back
       FROM _t t LEFT JOIN _solved s USING (ticket_id) LEFT JOIN _back b USING (ticket_id))
SELECT assigned_team, priority, count(*) AS tickets, count(hours) AS resolved, count(*) FILTER (WHERE back) AS reopened,
       avg(hours) AS avg_hours, quantile_disc(hours, 0.5) AS p50_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM _e GROUP BY ALL
"""

# Each ticket's last record, unless its last change resolved it.
OPEN_TICKETS_SQL = TICKET_HISTORY_CTE + """
, _record AS (SELECT * FROM _dec WHERE ticket_id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
_change AS (SELECT * FROM _c QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT r.ticket_id, r.client_id, r.created_at, r.request, r.request_type, r.priority, r.assigned_team, c.changed_at AS reopened_at
FROM _record r LEFT JOIN _change c ON r.ticket_id = c.ticket_id WHERE c.status IS DISTINCT FROM 'resolved'
"""
