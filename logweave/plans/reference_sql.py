"""DuckDB SQL stating what the store jobs of ``logweave.plans.jobs`` return.

Each constant is the result of the job of the same name run with its
default parameters, over views named after the tables. The tests run both
and compare them; the SQL shares no code with the Spark operators.
"""

# Shared pieces: the data-picked default parameters of the jobs.
BUSIEST_TEMPLATE = """(SELECT template_id FROM log_events WHERE NOT ignored AND template_id IS NOT NULL
   GROUP BY template_id ORDER BY count(*) DESC, template_id LIMIT 1)"""
FIRST_FATAL_TIME = """(SELECT timestamp FROM log_events WHERE NOT ignored
   AND level IN ('SEVERE', 'FATAL', 'ERROR') AND timestamp IS NOT NULL
   ORDER BY source_file, line_start LIMIT 1)"""
LISTING = "source_file, line_start, timestamp, level, logger, message, stack_trace, template_id, tags"
TIME_ORDER = "timestamp ASC NULLS LAST, source_file, line_start"

DISTINCT_FILES_SQL = "SELECT DISTINCT source_file FROM log_events ORDER BY source_file"

LIST_FILES_SQL = """
SELECT source_file, regexp_extract(source_file, '[^/]*$') AS name, count(*) AS total_events,
       count(*) FILTER (WHERE ignored) AS ignored_events, min(timestamp) AS earliest, max(timestamp) AS latest
FROM log_events GROUP BY source_file ORDER BY earliest ASC NULLS LAST, source_file
"""

LEVEL_COUNTS_SQL = """
SELECT level, count(*) AS count FROM log_events WHERE NOT ignored
GROUP BY level ORDER BY count DESC, level
"""

FILE_LEVEL_COUNTS_SQL = """
SELECT source_file, level, count(*) AS count FROM log_events WHERE NOT ignored GROUP BY source_file, level
"""

TOP_TEMPLATES_SQL = """
WITH c AS (
  SELECT template_id, count(*) AS count, count(DISTINCT source_file) AS file_count
  FROM log_events WHERE NOT ignored AND template_id IS NOT NULL GROUP BY template_id
), r AS (
  SELECT row_number() OVER (ORDER BY count DESC, template_id) AS rank, * FROM c
)
SELECT r.rank, r.template_id, t.template, r.count, r.file_count
FROM r LEFT JOIN log_templates t USING (template_id) WHERE r.rank <= 20 ORDER BY r.rank
"""

TOP_TEMPLATE_EXAMPLES_SQL = """
WITH c AS (
  SELECT template_id, count(*) AS count,
         arg_min(message, (source_file, line_start)) AS example,
         min((source_file, line_start)) AS first_pos
  FROM log_events WHERE NOT ignored AND template_id IS NOT NULL GROUP BY template_id
), r AS (SELECT *, row_number() OVER (ORDER BY count DESC, first_pos) AS rk FROM c)
SELECT r.template_id, r.count, t.template, r.example
FROM r LEFT JOIN log_templates t USING (template_id) WHERE rk <= 20 ORDER BY rk
"""

TAG_SUMMARY_SQL = """
SELECT * FROM (
  SELECT 'ignored' AS kind, CAST(NULL AS VARCHAR) AS tag, count(*) FILTER (WHERE ignored) AS count FROM log_events
  UNION ALL
  SELECT 'tag', tag, count(*) FROM (SELECT unnest(tags) AS tag FROM log_events WHERE NOT ignored) GROUP BY tag
) ORDER BY kind <> 'ignored', count DESC, tag
"""

TEMPLATE_FILE_BREAKDOWN_SQL = f"""
WITH c AS (
  SELECT source_file, count(*) AS count FROM log_events
  WHERE NOT ignored AND template_id = {BUSIEST_TEMPLATE} GROUP BY source_file
)
SELECT source_file, regexp_extract(source_file, '[^/]*$') AS name, count, sum(count) OVER () AS total
FROM c ORDER BY count DESC, source_file
"""

CROSS_FILE_TEMPLATES_SQL = """
WITH pf AS (
  SELECT template_id, source_file, count(*) AS count FROM log_events
  WHERE NOT ignored AND template_id IS NOT NULL GROUP BY template_id, source_file
), g AS (
  SELECT template_id, sum(count) AS total, count(*) AS file_count,
         list({'source_file': source_file, 'name': regexp_extract(source_file, '[^/]*$'), 'count': count}
              ORDER BY count DESC, source_file) AS per_file
  FROM pf GROUP BY template_id HAVING count(*) >= 2
)
SELECT g.template_id, t.template, g.total, g.file_count, g.per_file
FROM g LEFT JOIN log_templates t USING (template_id) ORDER BY file_count DESC, total DESC, template_id
"""

TEMPLATE_SUMMARY_SQL = """
WITH c AS (
  SELECT template_id, count(*) AS n, count(DISTINCT source_file) AS f FROM log_events
  WHERE NOT ignored AND template_id IS NOT NULL GROUP BY template_id
)
SELECT t.template_id, t.template, coalesce(c.n, 0) AS total_events, coalesce(c.f, 0) AS file_count
FROM log_templates t LEFT JOIN c USING (template_id) ORDER BY total_events DESC, template_id
"""

FILE_COMPARISON_SQL = """
WITH files AS (SELECT min(source_file) AS a, max(source_file) AS b FROM log_events),
c AS (
  SELECT template_id,
         count(*) FILTER (WHERE source_file = (SELECT a FROM files)) AS count_a,
         count(*) FILTER (WHERE source_file = (SELECT b FROM files)) AS count_b
  FROM log_events WHERE NOT ignored AND template_id IS NOT NULL
    AND source_file IN ((SELECT a FROM files), (SELECT b FROM files))
  GROUP BY template_id
)
SELECT CASE WHEN count_a > 0 AND count_b > 0 THEN 'shared' WHEN count_a > 0 THEN 'only_a' ELSE 'only_b' END
         AS section,
       c.template_id, t.template, count_a, count_b,
       CASE WHEN count_a > 0 AND count_b > 0 THEN count_b - count_a END AS diff
FROM c LEFT JOIN log_templates t USING (template_id)
ORDER BY section, count_a + count_b DESC, template_id
"""

TEMPLATE_TREND_SQL = f"""
SELECT e.source_file, regexp_extract(e.source_file, '[^/]*$') AS name, min(e.timestamp) AS first_ts,
       count(*) FILTER (WHERE NOT e.ignored AND e.template_id = {BUSIEST_TEMPLATE}) AS count,
       (SELECT template FROM log_templates WHERE template_id = {BUSIEST_TEMPLATE}) AS template
FROM log_events e GROUP BY e.source_file ORDER BY first_ts ASC NULLS LAST, e.source_file
"""

ACTIVE_EVENTS_SQL = "SELECT * FROM log_events WHERE NOT ignored"

EVENT_LISTING_SQL = f"SELECT {LISTING} FROM log_events ORDER BY {TIME_ORDER}"

FATAL_EVENTS_SQL = f"""
SELECT {LISTING} FROM log_events WHERE NOT ignored AND level IN ('SEVERE', 'FATAL', 'ERROR')
ORDER BY {TIME_ORDER}
"""

STACK_TRACES_SQL = f"""
SELECT {LISTING} FROM log_events WHERE NOT ignored AND stack_trace IS NOT NULL ORDER BY {TIME_ORDER}
"""

BY_LEVEL_SQL = f"SELECT {LISTING} FROM log_events WHERE NOT ignored AND level = 'SEVERE' ORDER BY {TIME_ORDER}"

BY_LOGGER_SQL = f"""
SELECT {LISTING} FROM log_events WHERE NOT ignored AND logger ILIKE '%agent%launch%' ORDER BY {TIME_ORDER}
"""

BY_TAG_SQL = f"""
SELECT {LISTING} FROM log_events WHERE NOT ignored AND list_contains(tags, 'agent-launch') ORDER BY {TIME_ORDER}
"""

BY_TEMPLATE_SQL = f"""
SELECT e.source_file, e.line_start, e.timestamp, e.level, e.logger, e.message, e.stack_trace, e.template_id,
       t.template, e.tags
FROM log_events e LEFT JOIN log_templates t USING (template_id)
WHERE NOT e.ignored AND e.template_id = {BUSIEST_TEMPLATE}
ORDER BY e.timestamp ASC NULLS LAST, e.source_file, e.line_start
"""

IN_WINDOW_SQL = f"""
SELECT source_file, line_start, timestamp, level, message, ignored FROM log_events
WHERE timestamp BETWEEN {FIRST_FATAL_TIME} - INTERVAL 2 HOUR AND {FIRST_FATAL_TIME} + INTERVAL 2 HOUR
ORDER BY source_file, line_start
"""

TIME_FILTER_SQL = """
WITH b AS (SELECT max(timestamp) - INTERVAL 12 HOUR AS lo, max(timestamp) AS hi FROM log_events)
SELECT source_file, line_start, timestamp, level, logger, message, template_id, tags,
       b.lo AS lo_bound, b.hi AS hi_bound
FROM log_events, b WHERE NOT ignored AND timestamp BETWEEN b.lo AND b.hi
"""

TIME_FILTER_BOUNDS_SQL = """
WITH b AS (SELECT max(timestamp) - INTERVAL 12 HOUR AS lo, max(timestamp) AS hi FROM log_events)
SELECT b.lo AS lo_bound, b.hi AS hi_bound,
       (SELECT count(*) FROM log_events WHERE NOT ignored AND timestamp BETWEEN b.lo AND b.hi) AS events
FROM b
"""

RESOLVE_FILES_SQL = """
SELECT DISTINCT source_file FROM log_events WHERE contains(source_file, 'agent.log') ORDER BY source_file
"""

TEMPLATE_HOURLY_COUNTS_SQL = """
SELECT template_id, to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS hour,
       count(*) AS count, count(DISTINCT source_file) AS files
FROM log_events WHERE NOT ignored AND template_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY template_id, hour
"""

TEMPLATE_FIRST_SEEN_SQL = """
WITH c AS (
  SELECT template_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
         arg_min(source_file, (timestamp, source_file, line_start)) AS first_file,
         arg_min(line_start, (timestamp, source_file, line_start)) AS first_line_start, count(*) AS events
  FROM log_events WHERE NOT ignored AND template_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY template_id
)
SELECT c.template_id, t.template, first_seen, last_seen, first_file, first_line_start, events
FROM c LEFT JOIN log_templates t USING (template_id)
"""

TOP_TEMPLATES_PER_FILE_SQL = """
WITH c AS (
  SELECT source_file, template_id, count(*) AS count FROM log_events
  WHERE NOT ignored AND template_id IS NOT NULL GROUP BY source_file, template_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY count DESC, template_id) AS rank FROM c
)
SELECT r.source_file, r.rank, r.template_id, t.template, r.count
FROM r LEFT JOIN log_templates t USING (template_id) WHERE rank <= 5
"""

TAG_DAILY_TREND_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS rid, CAST(timezone('UTC', timestamp) AS DATE) AS day, tags
  FROM log_events WHERE NOT ignored AND timestamp IS NOT NULL
), t AS (SELECT rid, day, unnest(tags) AS tag FROM rows)
SELECT tag, day, count(*) AS count, count(DISTINCT rid) AS events FROM t GROUP BY tag, day
"""

SYSLOG_PARSED = r"""
parsed AS (
  SELECT source_file, line_no, line,
         regexp_extract(line, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})\.(\d+)([+-])(\d\d):(\d\d) (.*\[\d*\]): (.*)',
                        ['wall', 'frac', 'sign', 'oh', 'om', 'system', 'message']) AS m
  FROM syslog_lines
  WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+[+-]\d\d:\d\d .*\[\d*\]: ')
), timed AS (
  SELECT source_file, line_no, line, m.system AS system, m.message AS message,
         timezone('UTC', try_strptime(m.wall, '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(substr(m.frac, 1, 6), 6, '0') AS BIGINT))
           - (CASE WHEN m.sign = '-' THEN -1 ELSE 1 END)
             * to_minutes(CAST(m.oh AS BIGINT) * 60 + CAST(m.om AS BIGINT))) AS timestamp
  FROM parsed WHERE CAST(m.oh AS INT) <= 23 AND CAST(m.om AS INT) <= 59
)"""

SYSLOG_SCAN_SQL = f"""
WITH {SYSLOG_PARSED}
SELECT source_file, line_no, timestamp, system, message, line FROM timed WHERE timestamp IS NOT NULL
"""

SYSLOG_CORRELATE_SQL = f"""
WITH {SYSLOG_PARSED}, ok AS (SELECT * FROM timed WHERE timestamp IS NOT NULL),
anchor AS (SELECT timestamp AS t FROM ok ORDER BY source_file, line_no LIMIT 1)
SELECT source_file, line_no, (epoch_us(timestamp) - epoch_us(anchor.t)) / 1e6 AS delay, line
FROM ok, anchor WHERE abs(epoch_us(timestamp) - epoch_us(anchor.t)) < 21600000000
"""

FATAL_SYSLOG_CORRELATE_SQL = f"""
WITH {SYSLOG_PARSED}, ok AS (SELECT * FROM timed WHERE timestamp IS NOT NULL),
anchors AS (
  SELECT DISTINCT source_file, line_start, timestamp FROM log_events
  WHERE NOT ignored AND level IN ('SEVERE', 'FATAL', 'ERROR') AND timestamp IS NOT NULL
)
SELECT a.source_file, a.line_start, s.source_file AS syslog_file, s.line_no AS syslog_line_no,
       (epoch_us(s.timestamp) - epoch_us(a.timestamp)) / 1e6 AS delay
FROM anchors a JOIN ok s ON abs(epoch_us(s.timestamp) - epoch_us(a.timestamp)) < 300000000
"""

DUPLICATE_LOG_FILES_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS lines, string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(0)
         ORDER BY line_no) AS body
  FROM log_lines GROUP BY source_file
), g AS (
  SELECT source_file, lines, min(source_file) OVER (PARTITION BY body, lines) AS group_file,
         count(*) OVER (PARTITION BY body, lines) AS copies FROM f
)
SELECT source_file, group_file, lines, copies FROM g WHERE copies > 1
"""

SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_snapshots),
l AS (SELECT *, lag(body) OVER (PARTITION BY log_name ORDER BY captured_at) AS prev FROM d)
SELECT log_name, captured_at, rotated, body FROM l WHERE prev IS NULL OR prev <> body
"""

FATAL_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY source_file, line_start) AS line_no,
       '  line ' || line_start || ' at '
       || coalesce(strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S.%f') || '+00:00', 'None')
       || ' ,' || level || ': ' || message AS text
FROM log_events WHERE NOT ignored AND level IN ('SEVERE', 'FATAL', 'ERROR')
"""

WINDOW_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, line_start) AS line_no,
       '  line ' || line_start || ' at '
       || strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S.%f') || '+00:00'
       || ' ,' || level || ': ' || message AS text
FROM log_events
WHERE timestamp BETWEEN {FIRST_FATAL_TIME} - INTERVAL 2 HOUR AND {FIRST_FATAL_TIME} + INTERVAL 2 HOUR
"""

TOP_TEMPLATES_REPORT_SQL = """
WITH c AS (
  SELECT template_id, count(*) AS count, min((source_file, line_start)) AS first_pos
  FROM log_events WHERE NOT ignored AND template_id IS NOT NULL GROUP BY template_id
), r AS (SELECT *, row_number() OVER (ORDER BY count DESC, first_pos) AS rk FROM c)
SELECT rk AS line_no,
       '  [#' || rk || ':' || printf('%2d', template_id) || '] x' || count || '  '
       || coalesce(t.template, 'None') AS text
FROM r LEFT JOIN log_templates t USING (template_id) WHERE rk <= 20 ORDER BY rk
"""

INGEST_SKIP_LOADED_SQL = """
WITH entries AS (SELECT DISTINCT path, is_dir FROM log_listing),
folders AS (
  SELECT path, row_number() OVER (ORDER BY path) AS input_pos FROM entries
  WHERE is_dir AND regexp_extract(path, '[^/]*$') = 'logs'
),
found AS (
  SELECT DISTINCT e.path FROM folders f JOIN entries e
    ON NOT e.is_dir AND regexp_extract(e.path, '^(.*)/[^/]+$', 1) = f.path
   AND regexp_matches(regexp_extract(e.path, '[^/]*$'), '^(?:.*\\.log|.*\\.log\\..*|.*\\.crash)$')
)
SELECT path, path IN (SELECT source_file FROM log_events) AS already_loaded,
       path NOT IN (SELECT source_file FROM log_events) AS to_read
FROM found
"""

LOG_DISCOVERY_SQL = """
WITH entries AS (SELECT DISTINCT path, is_dir FROM log_listing),
folders AS (
  SELECT path, row_number() OVER (ORDER BY path) AS input_pos FROM entries
  WHERE is_dir AND regexp_extract(path, '[^/]*$') = 'logs'
),
found AS (
  SELECT f.input_pos, e.path FROM folders f JOIN entries e
    ON NOT e.is_dir AND regexp_extract(e.path, '^(.*)/[^/]+$', 1) = f.path
   AND regexp_matches(regexp_extract(e.path, '[^/]*$'), '^(?:.*\\.log|.*\\.log\\..*|.*\\.crash)$')
), first AS (SELECT path, min(input_pos) AS input_pos FROM found GROUP BY path)
SELECT row_number() OVER (ORDER BY input_pos, path) AS position, path FROM first
"""

HEADER = (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4})\s+\[id=(\d+)\]\s+([A-Z]+)\s+([^#\s:]+)"
          r"(?:#(\w+))?:\s?(.*)$")

CLEAN_LINES = r"""
clean AS (
  SELECT source_file, line_no,
         regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END,
                        '\r$', '') AS line
  FROM log_lines
), marked AS (
  SELECT *, regexp_matches(line, '""" + HEADER + r"""') AS is_header FROM clean
)"""

HEADER_FIELDS = r"""
  regexp_extract(line, '""" + HEADER + r"""', 1) AS timestamp_raw,
  regexp_extract(line, '""" + HEADER + r"""', 2) AS thread_id,
  regexp_extract(line, '""" + HEADER + r"""', 3) AS level,
  regexp_extract(line, '""" + HEADER + r"""', 4) AS logger,
  nullif(regexp_extract(line, '""" + HEADER + r"""', 5), '') AS method,
  regexp_replace(regexp_extract(line, '""" + HEADER + r"""', 6), '^\s+|\s+$', '', 'g') AS message"""

HEADER_TIME = r"""
  CASE WHEN CAST(substr(timestamp_raw, 25, 2) AS INT) <= 23 AND CAST(substr(timestamp_raw, 27, 2) AS INT) <= 59
       THEN timezone('UTC', try_strptime(substr(timestamp_raw, 1, 23), '%Y-%m-%d %H:%M:%S.%g')
            - (CASE WHEN substr(timestamp_raw, 24, 1) = '-' THEN -1 ELSE 1 END)
              * to_minutes(CAST(substr(timestamp_raw, 25, 2) AS BIGINT) * 60
                           + CAST(substr(timestamp_raw, 27, 2) AS BIGINT))) END"""

HEADER_EXTRACT_SQL = f"""
WITH {CLEAN_LINES}, h AS (SELECT source_file, line_no, {HEADER_FIELDS} FROM marked WHERE is_header)
SELECT source_file, line_no, {HEADER_TIME} AS timestamp, timestamp_raw, thread_id, level, logger, method, message
FROM h
"""

PARSE_EVENTS_SQL = f"""
WITH {CLEAN_LINES}, s AS (
  SELECT *, max(CASE WHEN is_header THEN line_no END)
              OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS line_start
  FROM marked
), ev AS (
  SELECT source_file, line_start, max(line_no) AS line_end,
         string_agg(line, chr(10) ORDER BY line_no) AS raw,
         string_agg(line, chr(10) ORDER BY line_no)
           FILTER (WHERE NOT is_header AND regexp_matches(line, '\\S')) AS stack_trace,
         arg_min(line, line_no) AS line
  FROM s WHERE line_start IS NOT NULL GROUP BY source_file, line_start
), h AS (SELECT source_file, line_start, line_end, raw, stack_trace, {HEADER_FIELDS} FROM ev)
SELECT source_file, line_start, line_end, {HEADER_TIME} AS timestamp, timestamp_raw, thread_id, level, logger,
       method, message, stack_trace, raw
FROM h
"""

PARSE_REJECTS_SQL = f"""
WITH {CLEAN_LINES}, s AS (
  SELECT *, max(CASE WHEN is_header THEN line_no END)
              OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS line_start,
         regexp_extract(line, '{HEADER}', 1) AS timestamp_raw
  FROM marked
)
SELECT source_file, line_no,
       CASE WHEN line_start IS NULL THEN 'preamble' ELSE 'bad_time' END AS reason, line
FROM s
WHERE line_start IS NULL OR (is_header AND ({HEADER_TIME}) IS NULL)
"""

FAILURE_PRECURSORS_SQL = """
WITH e AS (
  SELECT DISTINCT source_file, line_start, timestamp, template_id, level FROM log_events
  WHERE NOT ignored AND timestamp IS NOT NULL AND template_id IS NOT NULL
), p AS (
  SELECT DISTINCT e.source_file, e.line_start, e.timestamp, e.template_id, e.level, b.template_id AS precursor_id
  FROM e JOIN e b ON b.source_file = e.source_file AND b.timestamp < e.timestamp
                 AND b.timestamp >= e.timestamp - INTERVAL 3600 SECONDS
), usual AS (SELECT precursor_id, count(*) / (SELECT count(*) FROM e) AS base_share FROM p GROUP BY precursor_id),
f AS (SELECT template_id, count(*) AS fatal_events FROM e WHERE level IN ('SEVERE', 'FATAL', 'ERROR') GROUP BY template_id),
n AS (
  SELECT template_id, precursor_id, count(*) AS preceded FROM p
  WHERE level IN ('SEVERE', 'FATAL', 'ERROR') GROUP BY template_id, precursor_id
)
SELECT template_id, precursor_id, fatal_events, preceded, preceded / fatal_events AS share, base_share,
       preceded / fatal_events / base_share AS lift
FROM n JOIN f USING (template_id) JOIN usual USING (precursor_id)
"""

HOST = "coalesce(nullif(split_part(ltrim(source_file, '/'), '/', 3), ''), source_file)"

HOST_INCIDENTS_SQL = f"""
WITH {SYSLOG_PARSED}, s AS (SELECT {HOST} AS host, timestamp FROM timed WHERE timestamp IS NOT NULL),
a AS (
  SELECT DISTINCT {HOST} AS host, source_file, line_start, timestamp FROM log_events
  WHERE NOT ignored AND level IN ('SEVERE', 'FATAL', 'ERROR') AND timestamp IS NOT NULL
), b AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 600 SECONDS, true) AS starts FROM a
  WINDOW w AS (PARTITION BY host ORDER BY timestamp, source_file, line_start)
), c AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY host ORDER BY timestamp, source_file, line_start
                                   ROWS UNBOUNDED PRECEDING) AS run FROM b
), i AS (
  SELECT host, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
         count(DISTINCT source_file) AS files, min((timestamp, source_file, line_start)) AS f
  FROM c GROUP BY host, run
)
SELECT host, started_at, ended_at, events, files, f[2] AS first_file, f[3] AS first_line_start,
       (SELECT count(*) FROM s WHERE s.host = i.host AND s.timestamp >= i.started_at - INTERVAL 60 SECONDS
                                 AND s.timestamp <= i.ended_at + INTERVAL 60 SECONDS) AS syslog_lines
FROM i
"""

FILE_GAPS_SQL = """
WITH t AS (
  SELECT source_file, timestamp, min(line_start) AS low, max(line_start) AS high FROM log_events
  WHERE timestamp IS NOT NULL GROUP BY source_file, timestamp
), n AS (
  SELECT *, lead(timestamp) OVER w AS gap_end, lead(low) OVER w AS line_after FROM t
  WINDOW w AS (PARTITION BY source_file ORDER BY timestamp)
)
SELECT source_file, timestamp AS gap_start, gap_end, (epoch_us(gap_end) - epoch_us(timestamp)) / 1e6 AS gap_seconds,
       high AS line_before, line_after
FROM n WHERE epoch_us(gap_end) - epoch_us(timestamp) > 43200000000
"""

SIGN_IN = "for (.*) from ([^ ]+) port [0-9]+ ssh2"

SECURITY_ALERTS_SQL = f"""
WITH {SYSLOG_PARSED.replace("syslog_lines", "auth_lines")}, l AS (
  SELECT * FROM timed WHERE timestamp IS NOT NULL AND regexp_matches(system, ' sshd\\[[0-9]+\\]$')
), f AS (
  SELECT source_file, timestamp, regexp_extract(message, 'Failed password {SIGN_IN}', 2) AS address,
         coalesce(try_cast(regexp_extract(message, '^message repeated ([0-9]+) times', 1) AS BIGINT), 1) AS n
  FROM l WHERE regexp_matches(message, '^(message repeated [0-9]+ times: \\[ )?Failed password {SIGN_IN}')
), a AS (
  SELECT source_file, line_no, timestamp, regexp_extract(message, '^Accepted [^ ]+ {SIGN_IN}', 1) AS user_name,
         regexp_extract(message, '^Accepted [^ ]+ {SIGN_IN}', 2) AS address
  FROM l WHERE regexp_matches(message, '^Accepted [^ ]+ {SIGN_IN}')
)
SELECT a.source_file, a.line_no, a.timestamp, a.user_name, a.address, sum(f.n)::BIGINT AS failures,
       count(DISTINCT f.source_file) AS hosts
FROM a JOIN f ON f.address = a.address AND f.timestamp <= a.timestamp
             AND f.timestamp >= a.timestamp - INTERVAL 600 SECONDS
GROUP BY ALL HAVING sum(f.n) >= 5
"""

TEMPLATE_DRIFT_SQL = """
WITH t AS (
  SELECT template_id, version, template,
         list_filter(regexp_split_to_array(template, '\\s+'), lambda x: x <> '') AS tokens FROM log_template_versions
), p AS (SELECT *, lag(tokens) OVER (PARTITION BY template_id ORDER BY version) AS before FROM t),
c AS (
  SELECT *, CASE WHEN before IS NULL OR before = tokens THEN 'same'
                 WHEN len(before) = len(tokens)
                      AND len(list_filter(list_zip(before, tokens), lambda x: x[1] <> x[2] AND x[2] <> '<*>')) = 0
                 THEN 'generalised' ELSE 'rewritten' END AS kind,
         len(list_filter(list_zip(before, tokens), lambda x: x[1] <> x[2])) AS lost
  FROM p
)
SELECT template_id, min(version) AS first_version, max(version) AS last_version,
       arg_min(template, version) AS first_template, arg_max(template, version) AS last_template,
       count(*) FILTER (kind = 'generalised') AS generalised, count(*) FILTER (kind = 'rewritten') AS rewritten,
       coalesce(sum(lost) FILTER (kind = 'generalised'), 0)::BIGINT AS tokens_lost,
       coalesce(len(list_filter(arg_max(tokens, version), lambda x: x = '<*>')) / nullif(len(arg_max(tokens, version)), 0), 0)
         AS wildcard_share
FROM c GROUP BY template_id
"""

DAILY_DIGEST_SQL = """
WITH e AS (
  SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, source_file, template_id, NOT ignored AS active,
         NOT ignored AND level IN ('SEVERE', 'FATAL', 'ERROR') AS fatal
  FROM log_events WHERE timestamp IS NOT NULL
), days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
c AS (
  SELECT day, count(*) FILTER (active) AS events, count(*) FILTER (NOT active) AS ignored_events,
         count(*) FILTER (fatal) AS fatal_events, count(DISTINCT source_file) FILTER (active) AS files FROM e GROUP BY day
), n AS (
  SELECT day, count(*) AS new_templates
  FROM (SELECT min(day) AS day FROM e WHERE active AND template_id IS NOT NULL GROUP BY template_id) GROUP BY day
), t AS (
  SELECT day, template_id FROM e WHERE fatal AND template_id IS NOT NULL GROUP BY day, template_id
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, template_id) = 1
)
SELECT day, coalesce(events, 0) AS events, coalesce(ignored_events, 0) AS ignored_events,
       coalesce(fatal_events, 0) AS fatal_events,
       coalesce(fatal_events, 0) - lag(coalesce(fatal_events, 0)) OVER (ORDER BY day) AS fatal_change,
       coalesce(files, 0) AS files, coalesce(new_templates, 0) AS new_templates,
       t.template_id AS top_fatal_template_id, l.template AS top_fatal_template
FROM days LEFT JOIN c USING (day) LEFT JOIN n USING (day) LEFT JOIN t USING (day)
LEFT JOIN log_templates l ON l.template_id = t.template_id
"""

ROOT_CAUSES_SQL = """
WITH l AS (
  SELECT source_file, template_id, timestamp, string_split(stack_trace, chr(10)) AS lines
  FROM log_events WHERE NOT ignored AND stack_trace IS NOT NULL
), c AS (
  SELECT *, list_max(list_filter(range(1, len(lines) + 1), lambda i: starts_with(lines[i], 'Caused by:'))) AS caused,
         list_min(list_filter(range(1, len(lines) + 1), lambda i: regexp_matches(
           lines[i], '^[\\w.$]+(?:Exception|Error|Throwable)\\d*\\b'))) AS thrown FROM l
), n AS (
  SELECT *, CASE WHEN caused IS NOT NULL THEN trim(string_split(lines[caused], ':')[2])
                 ELSE regexp_extract(lines[thrown], '^[\\w.$]+(?:Exception|Error|Throwable)\\d*\\b') END AS exception,
         list_filter(list_transform(lines[coalesce(caused, thrown) + 1:], lambda x: trim(x, E' \\t\\r')),
                     lambda x: starts_with(x, 'at '))[1] AS frame
  FROM c WHERE coalesce(caused, thrown) IS NOT NULL
)
SELECT exception, string_split(frame[4:], '(')[1] AS thrown_at, count(*) AS events, count(DISTINCT source_file) AS files,
       count(DISTINCT template_id) AS templates, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM n GROUP BY ALL
"""

TEMPLATE_VALUES_SQL = """
WITH t AS (
  SELECT DISTINCT template_id, list_filter(regexp_split_to_array(template, '\\s+'), lambda x: x <> '') AS parts FROM log_templates
), e AS (
  SELECT template_id, source_file, list_filter(regexp_split_to_array(concat_ws(' ', message, nullif(regexp_extract(
           trim(string_split(stack_trace, chr(10))[1]), '^[\\w.$]+(?:Exception|Error|Throwable)\\d*'), '')), '\\s+'),
           lambda x: x <> '') AS tokens
  FROM log_events WHERE NOT ignored
), v AS (
  SELECT template_id, source_file, unnest(range(1, len(parts) + 1)) AS position, unnest(parts) AS part, unnest(tokens) AS value
  FROM e JOIN t USING (template_id) WHERE len(parts) = len(tokens)
), c AS (
  SELECT template_id, position, value, count(*) AS count, count(DISTINCT source_file) AS files
  FROM v WHERE regexp_matches(part, '<(\\*|NUM|IP|PATH|URL|HEX|#NUM)>') GROUP BY ALL
)
SELECT template_id, position, row_number() OVER (PARTITION BY template_id, position ORDER BY count DESC, value) AS rank,
       value, count, files, count(*) OVER (PARTITION BY template_id, position) AS distinct_values
FROM c QUALIFY rank <= 10
"""
