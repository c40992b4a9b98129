"""SQL stating what the series and run-log jobs return (DuckDB, raw tables as views under their names)."""

# decimal number text and YYYY-MM-DD text, as the series API writes them
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

FLAT_CTE = """
flat AS (
    SELECT series_code, request_kind, window_no, page_offset, fetched_at,
           CAST(pos - 1 AS INTEGER) AS position, page_offset + pos - 1 AS seq,
           observations[pos].date AS date, observations[pos].value AS value,
           observations[pos].realtime_start AS realtime_start, observations[pos].realtime_end AS realtime_end
    FROM (SELECT *, generate_subscripts(observations, 1) AS pos FROM series_pages) p)
"""

LATEST_COPY_FLAT_CTE = """
latest_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY series_code, request_kind, window_no, page_offset
                                     ORDER BY fetched_at DESC) AS rn
        FROM series_pages) x
    WHERE rn = 1),
copy_flat AS (
    SELECT series_code, request_kind, window_no, page_offset, fetched_at,
           CAST(pos - 1 AS INTEGER) AS position,
           observations[pos].date AS date, observations[pos].value AS value,
           observations[pos].realtime_start AS realtime_start, observations[pos].realtime_end AS realtime_end
    FROM (SELECT *, generate_subscripts(observations, 1) AS pos FROM latest_copy) p)
"""

_DATE_OK = "coalesce(regexp_full_match({c}, '" + DATE_RE + "') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false)"
_VALUE_OK = "coalesce(value = '.' OR regexp_full_match(value, '" + DECIMAL_RE + "'), false)"

REJECTS_CTE = LATEST_COPY_FLAT_CTE + """,
rejects AS (
    SELECT *, CASE WHEN NOT """ + _DATE_OK.replace("{c}", "date") + """ THEN 'date'
                   WHEN NOT """ + _VALUE_OK + """ THEN 'value'
                   WHEN NOT """ + _DATE_OK.replace("{c}", "realtime_start") + """ THEN 'realtime_start'
                   WHEN NOT """ + _DATE_OK.replace("{c}", "realtime_end") + """ THEN 'realtime_end' END AS field
    FROM copy_flat)
"""

# the same checks over the elements of every landed copy: an older copy can hold dates that a newer one lacks
ALL_COPIES_CTE = REJECTS_CTE.replace("FROM series_pages) x\n    WHERE rn = 1)", "FROM series_pages) x)")

LATEST_SERIES_CTE = ALL_COPIES_CTE + """,
latest_el AS (SELECT * FROM rejects WHERE request_kind = 'latest'
              AND series_code IN (SELECT series_code FROM series_catalog)),
latest_bad AS (SELECT DISTINCT series_code FROM latest_el
               WHERE NOT """ + _DATE_OK.replace("{c}", "date") + " OR NOT " + _VALUE_OK + """),
latest_series AS (
    SELECT l.series_code, l.date, l.value, c.description AS series_name, c.name AS category, c.dataset
    FROM (SELECT series_code, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, CAST(value AS DOUBLE) AS value,
                 row_number() OVER (PARTITION BY series_code, CAST(strptime(date, '%Y-%m-%d') AS DATE)
                                    ORDER BY fetched_at DESC, CAST(value AS DOUBLE) DESC) AS rn
          FROM latest_el WHERE value <> '.' AND series_code NOT IN (SELECT series_code FROM latest_bad)) l
    JOIN series_catalog c USING (series_code)
    WHERE l.rn = 1)
"""

VINTAGE_SERIES_CTE = ALL_COPIES_CTE + """,
vintage_el AS (SELECT * FROM rejects WHERE request_kind = 'vintage'
               AND series_code IN (SELECT series_code FROM series_catalog WHERE dataset LIKE 'macro.%')),
vintage_bad AS (SELECT DISTINCT series_code FROM vintage_el WHERE field IS NOT NULL),
vintage_series AS (
    SELECT v.series_code, v.date, v.realtime_start, v.realtime_end, v.value,
           c.description AS series_name, c.name AS category, c.dataset
    FROM (SELECT series_code, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date,
                 CAST(strptime(realtime_start, '%Y-%m-%d') AS DATE) AS realtime_start,
                 CAST(strptime(realtime_end, '%Y-%m-%d') AS DATE) AS realtime_end,
                 CAST(value AS DOUBLE) AS value,
                 row_number() OVER (PARTITION BY series_code, date, realtime_start
                                    ORDER BY fetched_at DESC, realtime_end DESC, CAST(value AS DOUBLE) DESC) AS rn
          FROM vintage_el WHERE value <> '.' AND series_code NOT IN (SELECT series_code FROM vintage_bad)) v
    JOIN series_catalog c USING (series_code)
    WHERE v.rn = 1 AND c.dataset LIKE 'macro.%')
"""

SERIES_OBSERVATIONS_FLAT = "WITH " + FLAT_CTE + "SELECT * FROM flat"

SERIES_VALUE_REJECTS = "WITH " + REJECTS_CTE + """
SELECT series_code, request_kind, window_no, page_offset, position, field,
       CASE field WHEN 'date' THEN date WHEN 'value' THEN value WHEN 'realtime_start' THEN realtime_start
                  ELSE realtime_end END AS bad_text
FROM rejects WHERE field IS NOT NULL
"""

INGEST_SERIES_LATEST = "WITH " + LATEST_SERIES_CTE + "SELECT * FROM latest_series"

INGEST_SERIES_VINTAGES = "WITH " + VINTAGE_SERIES_CTE + """
SELECT * FROM vintage_series WHERE dataset LIKE 'macro.%'
"""

SERIES_OBSERVATION_RANGE = "WITH " + LATEST_SERIES_CTE + """
SELECT * FROM latest_series WHERE date BETWEEN DATE '2000-01-01' AND DATE '2009-12-31'
"""

SERIES_MONTH_END = "WITH " + LATEST_SERIES_CTE + """
SELECT series_code, CAST(date_trunc('month', date) AS DATE) AS month, max(date) AS date,
       arg_max(value, date) AS value
FROM latest_series GROUP BY 1, 2
"""

SERIES_AS_OF = "WITH " + VINTAGE_SERIES_CTE + """
SELECT series_code, date, value, realtime_start FROM (
    SELECT *, row_number() OVER (PARTITION BY series_code, date ORDER BY realtime_start DESC) AS rn
    FROM vintage_series
    WHERE realtime_start <= DATE '2010-06-30' AND DATE '2010-06-30' <= realtime_end) x
WHERE rn = 1
"""

SERIES_REVISION_HISTORY = "WITH " + VINTAGE_SERIES_CTE + """
SELECT series_code, date, count(DISTINCT realtime_start) AS n_revisions,
       min(realtime_start) AS first_release, arg_min(value, realtime_start) AS first_value,
       max(realtime_start) AS latest_start, arg_max(value, realtime_start) AS latest_value,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE arg_max(value, realtime_start) - arg_min(value, realtime_start) END
           AS total_revision
FROM vintage_series GROUP BY 1, 2
"""

SERIES_COVERAGE = "WITH " + LATEST_SERIES_CTE + """,
markers AS (SELECT DISTINCT series_code, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date
            FROM latest_el WHERE value = '.'),
unfilled AS (SELECT series_code, count(*) AS n FROM markers m
             WHERE NOT EXISTS (SELECT 1 FROM latest_series s WHERE s.series_code = m.series_code AND s.date = m.date)
             GROUP BY 1)
SELECT s.series_code, s.dataset, count(*) AS n_obs, min(s.date) AS first_date, max(s.date) AS last_date,
       coalesce(max(u.n), 0) AS n_missing
FROM latest_series s LEFT JOIN unfilled u USING (series_code)
GROUP BY 1, 2
"""

SERIES_MISSING_PAGES = """
WITH latest AS (
    SELECT * FROM (
        SELECT series_code, request_kind, window_no, total_count, page_limit,
               row_number() OVER (PARTITION BY series_code, request_kind, window_no
                                  ORDER BY fetched_at DESC, total_count DESC, page_limit DESC) AS rn
        FROM series_pages) x WHERE rn = 1),
expected AS (
    SELECT series_code, request_kind, window_no,
           unnest(CASE WHEN page_limit > 0 THEN range(0, greatest(total_count, 1), page_limit) ELSE [0] END)
               AS page_offset
    FROM latest)
SELECT e.* FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM series_pages p WHERE p.series_code = e.series_code
                  AND p.request_kind = e.request_kind AND p.window_no IS NOT DISTINCT FROM e.window_no
                  AND p.page_offset = e.page_offset)
"""

PENDING_SERIES_REQUESTS = """
WITH expected AS (
    SELECT series_code, 'latest' AS request_kind, CAST(NULL AS INTEGER) AS window_no FROM series_catalog
    UNION ALL
    SELECT series_code, 'vintage', CAST(unnest(range(0, CAST(ceil(len(list_distinct(vintage_dates)) / 2000) AS BIGINT))) AS INTEGER)
    FROM series_catalog WHERE vintage_dates IS NOT NULL AND len(vintage_dates) > 0)
SELECT * FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM series_pages p WHERE p.series_code = e.series_code
                  AND p.request_kind = e.request_kind AND p.window_no IS NOT DISTINCT FROM e.window_no)
"""

VINTAGE_REQUEST_WINDOWS = """
WITH d AS (
    SELECT series_code, v, row_number() OVER (PARTITION BY series_code ORDER BY v) - 1 AS n
    FROM (SELECT DISTINCT series_code, unnest(vintage_dates) AS v FROM series_catalog
          WHERE vintage_dates IS NOT NULL) x)
SELECT series_code, CAST(n // 2000 AS INTEGER) AS window_no, CAST(min(v) AS DATE) AS first_date,
       CAST(max(v) AS DATE) AS last_date, CAST(count(*) AS INTEGER) AS n_dates
FROM d GROUP BY 1, 2
"""

RUN_LOG_SUMMARY = """
SELECT dataset, lower(trim(status)) AS status, count(*) AS n_entries, max(timestamp) AS last_timestamp
FROM run_log GROUP BY 1, 2
"""

FAILED_RUNS = """
SELECT entry_id, timestamp, dataset, ticker, error_message FROM run_log WHERE lower(trim(status)) = 'failed'
"""

TICKER_MAPPING = """
SELECT DISTINCT ticker AS raw_ticker,
       CASE WHEN ticker LIKE '%\\_old' ESCAPE '\\' THEN ticker[1:len(ticker) - 4] ELSE ticker END AS ticker,
       ticker LIKE '%\\_old' ESCAPE '\\' AS is_delisted
FROM run_log WHERE ticker IS NOT NULL
"""

SERIES_REALTIME_PANEL = "WITH " + VINTAGE_SERIES_CTE + """,
vd AS (SELECT DISTINCT series_code, CAST(try_strptime(v, '%Y-%m-%d') AS DATE) AS vintage_date
       FROM (SELECT series_code, unnest(vintage_dates) AS v FROM series_catalog WHERE vintage_dates IS NOT NULL) x),
valid AS (SELECT d.series_code, d.vintage_date, r.date, r.realtime_start, r.value
          FROM vd d JOIN vintage_series r ON r.series_code = d.series_code
           AND r.realtime_start <= d.vintage_date AND d.vintage_date <= r.realtime_end
          WHERE d.vintage_date IS NOT NULL)
SELECT series_code, vintage_date, max(date) AS obs_date,
       arg_max(value, date::VARCHAR || ' ' || realtime_start::VARCHAR) AS value
FROM valid GROUP BY 1, 2
"""

SERIES_REVISIONS_IN_RANGE = "WITH " + VINTAGE_SERIES_CTE + """
SELECT * FROM vintage_series WHERE date BETWEEN DATE '2000-01-01' AND DATE '2009-12-31'
"""

SERIES_REVISIONS_STITCHED = "WITH " + VINTAGE_SERIES_CTE + """,
v AS (SELECT * FROM vintage_series WHERE dataset LIKE 'macro.%' AND realtime_start <= realtime_end),
edges AS (SELECT series_code, date, dataset, realtime_start AS edge FROM v
          UNION SELECT series_code, date, dataset, realtime_end + 1 FROM v),
pieces AS (SELECT *, lead(edge) OVER (PARTITION BY series_code, date ORDER BY edge) - 1 AS upto FROM edges),
valued AS (
    SELECT p.series_code, p.date, p.dataset, p.edge, p.upto, arg_max(v.value, v.realtime_start) AS value
    FROM pieces p JOIN v ON v.series_code = p.series_code AND v.date = p.date AND v.realtime_start <= p.edge AND p.edge <= v.realtime_end
    GROUP BY ALL),
marked AS (
    SELECT *, CASE WHEN lag(upto) OVER o = edge - 1 AND lag(value) OVER o = value THEN 0 ELSE 1 END AS is_new
    FROM valued WINDOW o AS (PARTITION BY series_code, date ORDER BY edge)),
runs AS (SELECT *, sum(is_new) OVER (PARTITION BY series_code, date ORDER BY edge) AS run FROM marked)
SELECT series_code, date, min(edge) AS valid_from, max(upto) AS valid_to, any_value(value) AS value, any_value(dataset) AS dataset
FROM runs GROUP BY series_code, date, run
"""
