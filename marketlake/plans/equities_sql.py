"""SQL stating what the equity jobs return, written for DuckDB over the raw tables registered as views
under their own names. Each statement states what its job returns, as an independent check.

Stored (merged) tables are spelled out as CTEs: NaN becomes NULL, then one row per key, the
newest load first; where the source gives no order, the row with the larger remaining columns
(descending, NULLs last) is kept, as the Spark jobs do.
"""

MERGED_DAILY_CTE = """
merged_daily AS (
    SELECT permno, date, ret, retx, prc, vol, shrout, cfacshr, CAST(year(date) AS INTEGER) AS year, batch_no
    FROM (
        SELECT permno, date,
               CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret,
               CASE WHEN isnan(retx) THEN NULL ELSE retx END AS retx,
               CASE WHEN isnan(prc) THEN NULL ELSE prc END AS prc,
               CASE WHEN isnan(vol) THEN NULL ELSE vol END AS vol,
               CASE WHEN isnan(shrout) THEN NULL ELSE shrout END AS shrout,
               CASE WHEN isnan(cfacshr) THEN NULL ELSE cfacshr END AS cfacshr,
               batch_no,
               row_number() OVER (PARTITION BY permno, date ORDER BY batch_no DESC, row_seq DESC) AS rn
        FROM stock_daily) s
    WHERE rn = 1)
"""

STORED_DELISTINGS_CTE = """
stored_delistings AS (
    SELECT permno, dlstdt, dlstcd, dlret, dlprc FROM (
        SELECT *, row_number() OVER (PARTITION BY permno, dlstdt
                                     ORDER BY dlstcd DESC, dlret DESC NULLS LAST, dlprc DESC NULLS LAST) AS rn
        FROM (SELECT permno, dlstdt, dlstcd,
                     CASE WHEN isnan(dlret) THEN NULL ELSE dlret END AS dlret,
                     CASE WHEN isnan(dlprc) THEN NULL ELSE dlprc END AS dlprc
              FROM delistings) c) r
    WHERE rn = 1)
"""

STORED_DISTRIBUTIONS_CTE = """
stored_distributions AS (
    SELECT permno, date, distcd, divamt, facpr, facshr FROM (
        SELECT *, row_number() OVER (PARTITION BY permno, date, distcd
                                     ORDER BY divamt DESC NULLS LAST, facpr DESC NULLS LAST,
                                              facshr DESC NULLS LAST) AS rn
        FROM (SELECT permno, date, distcd,
                     CASE WHEN isnan(divamt) THEN NULL ELSE divamt END AS divamt,
                     CASE WHEN isnan(facpr) THEN NULL ELSE facpr END AS facpr,
                     CASE WHEN isnan(facshr) THEN NULL ELSE facshr END AS facshr
              FROM distributions) c) r
    WHERE rn = 1)
"""

STORED_NAMES_CTE = """
stored_names AS (
    SELECT permno, namedt, ticker, comnam, exchcd, shrcd, siccd, ncusip FROM (
        SELECT *, row_number() OVER (PARTITION BY permno, namedt
                                     ORDER BY ticker DESC NULLS LAST, comnam DESC NULLS LAST,
                                              exchcd DESC NULLS LAST, shrcd DESC NULLS LAST,
                                              siccd DESC NULLS LAST, ncusip DESC NULLS LAST) AS rn
        FROM security_names) r
    WHERE rn = 1)
"""

STORED_SPELLS_CTE = """
stored_spells AS (
    SELECT permno, start, ending FROM (
        SELECT *, row_number() OVER (PARTITION BY permno, start ORDER BY ending DESC NULLS LAST) AS rn
        FROM index_spells) r
    WHERE rn = 1)
"""

NAME_SPELLS_CTE = STORED_NAMES_CTE + """,
name_spells AS (
    SELECT permno, namedt,
           lead(namedt) OVER (PARTITION BY permno ORDER BY namedt) - 1 AS nameenddt,
           ticker, comnam, exchcd, shrcd, siccd, ncusip
    FROM stored_names)
"""

DAR_CTE = MERGED_DAILY_CTE + "," + STORED_DELISTINGS_CTE + """,
dar AS (
    SELECT coalesce(m.permno, d.permno) AS permno, coalesce(m.date, d.dlstdt) AS date, m.ret, d.dlret,
           CASE WHEN m.ret IS NOT NULL AND d.dlret IS NOT NULL THEN (1 + m.ret) * (1 + d.dlret) - 1
                ELSE coalesce(m.ret, d.dlret) END AS ret_adj,
           m.permno IS NULL AS from_delisting, m.prc, m.shrout
    FROM merged_daily m FULL OUTER JOIN stored_delistings d ON m.permno = d.permno AND m.date = d.dlstdt)
"""

NAMES_AS_OF_CTE = MERGED_DAILY_CTE + "," + NAME_SPELLS_CTE + """,
names_as_of AS (
    SELECT m.permno, m.date, n.namedt, n.ticker, n.comnam, n.exchcd, n.shrcd, n.siccd, n.ncusip
    FROM merged_daily m LEFT JOIN name_spells n
      ON n.permno = m.permno AND n.namedt <= m.date AND (n.nameenddt IS NULL OR m.date <= n.nameenddt))
"""

MONTHLY_CTE = DAR_CTE + """,
monthly AS (
    SELECT permno, CAST(date_trunc('month', date) AS DATE) AS month, count(ret_adj) AS n_days,
           product(1 + ret_adj) - 1 AS ret_month
    FROM dar WHERE ret_adj IS NOT NULL GROUP BY 1, 2)
"""

INDEX_RETURNS_CTE = DAR_CTE + """,
constituents AS (
    SELECT c.permno, c.date, c.ret_adj,
           (SELECT abs(m2.prc) * m2.shrout FROM merged_daily m2
            WHERE m2.permno = c.permno AND m2.date < c.date ORDER BY m2.date DESC LIMIT 1) AS weight
    FROM dar c
    WHERE EXISTS (SELECT 1 FROM index_spells s WHERE s.permno = c.permno AND s.start <= c.date
                  AND (s.ending IS NULL OR c.date <= s.ending))),
index_returns AS (
    SELECT date, count(ret_adj) AS n_members, avg(ret_adj) AS ew_ret,
           CASE WHEN sum(CASE WHEN ret_adj IS NOT NULL THEN weight END) <> 0
                THEN sum(CASE WHEN ret_adj IS NOT NULL THEN weight * ret_adj END)
                     / sum(CASE WHEN ret_adj IS NOT NULL THEN weight END) END AS vw_ret
    FROM constituents GROUP BY date HAVING count(ret_adj) > 0)
"""

DAILY_COVERAGE_AFTER_MERGE = "WITH " + MERGED_DAILY_CTE + """
SELECT permno, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE ret IS NULL) AS missing_ret, count(*) FILTER (WHERE vol IS NULL) AS missing_vol,
       count(*) FILTER (WHERE batch_no >= 1) AS from_new_batch
FROM merged_daily GROUP BY permno
"""

MISSING_VALUE_REPORT = "WITH " + MERGED_DAILY_CTE + """
SELECT year, 'ret' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ret IS NULL) AS n_missing FROM merged_daily GROUP BY year
UNION ALL SELECT year, 'retx', count(*), count(*) FILTER (WHERE retx IS NULL) FROM merged_daily GROUP BY year
UNION ALL SELECT year, 'prc', count(*), count(*) FILTER (WHERE prc IS NULL) FROM merged_daily GROUP BY year
UNION ALL SELECT year, 'vol', count(*), count(*) FILTER (WHERE vol IS NULL) FROM merged_daily GROUP BY year
UNION ALL SELECT year, 'shrout', count(*), count(*) FILTER (WHERE shrout IS NULL) FROM merged_daily GROUP BY year
UNION ALL SELECT year, 'cfacshr', count(*), count(*) FILTER (WHERE cfacshr IS NULL) FROM merged_daily GROUP BY year
"""

INGEST_STOCK_DAILY = "WITH " + MERGED_DAILY_CTE + """
SELECT permno, date, ret, retx, prc, vol, shrout, cfacshr, year FROM merged_daily
"""

DECODED_PRICES = "WITH " + MERGED_DAILY_CTE + """
SELECT permno, date, abs(prc) AS price, prc < 0 AS is_midpoint, ret - retx AS div_return,
       abs(prc) * shrout * 1000 AS market_cap
FROM merged_daily
"""

SPLIT_ADJUSTED_DAILY = "WITH " + MERGED_DAILY_CTE + """
SELECT permno, date, CASE WHEN cfacshr <> 0 THEN abs(prc) / cfacshr END AS adj_prc,
       vol * cfacshr AS adj_vol, shrout * cfacshr AS adj_shrout
FROM merged_daily
"""

EXTREME_RETURNS = "WITH " + MERGED_DAILY_CTE + """
SELECT permno, date, ret, prc FROM merged_daily WHERE abs(ret) > 0.5
"""

DELISTING_ADJUSTED_RETURNS = "WITH " + DAR_CTE + """
SELECT permno, date, ret, dlret, ret_adj, from_delisting FROM dar
"""

MEMBERS_AS_OF = "WITH " + MERGED_DAILY_CTE + """
SELECT permno, date, ret, retx, prc, vol, shrout, cfacshr, year FROM merged_daily m
WHERE EXISTS (SELECT 1 FROM index_spells s WHERE s.permno = m.permno AND s.start <= m.date
              AND (s.ending IS NULL OR m.date <= s.ending))
"""

UNIVERSE_DAILY = "WITH " + MERGED_DAILY_CTE + """
SELECT permno, date, ret, retx, prc, vol, shrout, cfacshr, year FROM merged_daily
WHERE permno IN (SELECT permno FROM index_spells)
"""

NAME_SPELLS = "WITH " + NAME_SPELLS_CTE + """
SELECT * FROM name_spells
"""

NAMES_AS_OF = "WITH " + NAMES_AS_OF_CTE + """
SELECT * FROM names_as_of
"""

PENDING_SECURITIES = """
SELECT permno, count(*) AS n_spells FROM index_spells
WHERE permno NOT IN (SELECT DISTINCT permno FROM stock_daily WHERE permno IS NOT NULL)
GROUP BY permno
"""

STOCK_DAILY_CONFLICTS = """
SELECT permno, date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(b0) AS first_batch, max(b1) AS last_batch
FROM (SELECT permno, date, ret, retx, prc, vol, shrout, cfacshr, count(*) AS n,
             min(batch_no) AS b0, max(batch_no) AS b1
      FROM stock_daily GROUP BY ALL) v
GROUP BY permno, date HAVING sum(n) > 1
"""

UPSERT_PREVIEW = """
WITH clean AS (
    SELECT permno, date, batch_no, row_seq,
           CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret,
           CASE WHEN isnan(retx) THEN NULL ELSE retx END AS retx,
           CASE WHEN isnan(prc) THEN NULL ELSE prc END AS prc,
           CASE WHEN isnan(vol) THEN NULL ELSE vol END AS vol,
           CASE WHEN isnan(shrout) THEN NULL ELSE shrout END AS shrout,
           CASE WHEN isnan(cfacshr) THEN NULL ELSE cfacshr END AS cfacshr
    FROM stock_daily),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY permno, date ORDER BY batch_no DESC, row_seq DESC) AS rn
                     FROM clean WHERE batch_no < 6) x WHERE rn = 1),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY permno, date ORDER BY row_seq DESC) AS rn
                     FROM clean WHERE batch_no = 6) x WHERE rn = 1),
j AS (SELECT s.permno IS NOT NULL AS in_s, i.permno IS NOT NULL AS in_i,
             (s.ret IS DISTINCT FROM i.ret OR s.retx IS DISTINCT FROM i.retx OR s.prc IS DISTINCT FROM i.prc
              OR s.vol IS DISTINCT FROM i.vol OR s.shrout IS DISTINCT FROM i.shrout
              OR s.cfacshr IS DISTINCT FROM i.cfacshr) AS differs
      FROM s FULL OUTER JOIN i ON s.permno = i.permno AND s.date = i.date)
SELECT CAST(6 AS INTEGER) AS batch_no,
       count(*) FILTER (WHERE NOT in_s) AS n_inserted,
       count(*) FILTER (WHERE in_s AND in_i AND differs) AS n_updated,
       count(*) FILTER (WHERE in_s AND in_i AND NOT differs) AS n_unchanged,
       count(*) FILTER (WHERE NOT in_i) AS n_retained
FROM j
"""

CALENDAR_GAPS = "WITH " + MERGED_DAILY_CTE + """,
cal AS (SELECT DISTINCT date FROM merged_daily),
per AS (SELECT permno, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
        FROM merged_daily GROUP BY permno)
SELECT permno, first_date, last_date, n_rows,
       (SELECT count(*) FROM cal WHERE cal.date BETWEEN per.first_date AND per.last_date) - n_rows AS missing_days
FROM per
"""

MONTHLY_SECURITY_RETURNS = "WITH " + MONTHLY_CTE + """
SELECT * FROM monthly
"""

INDEX_CONSTITUENT_RETURNS = "WITH " + DAR_CTE + """
SELECT permno, date, ret_adj FROM dar c
WHERE EXISTS (SELECT 1 FROM index_spells s WHERE s.permno = c.permno AND s.start <= c.date
              AND (s.ending IS NULL OR c.date <= s.ending))
"""

INDEX_DAILY_RETURNS = "WITH " + INDEX_RETURNS_CTE + """
SELECT * FROM index_returns
"""

ROLLING_VOLATILITY_21D = "WITH " + MERGED_DAILY_CTE + """
SELECT permno, date,
       CAST(count(ret) OVER w AS INTEGER) AS n_obs,
       CASE WHEN count(ret) OVER w >= 15 THEN stddev_samp(ret) OVER w END AS vol_21d
FROM merged_daily
WINDOW w AS (PARTITION BY permno ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

ROLLING_BETA_252D = "WITH " + INDEX_RETURNS_CTE + """,
pairs AS (
    SELECT m.permno, m.date,
           CASE WHEN m.ret IS NOT NULL AND i.ew_ret IS NOT NULL THEN m.ret END AS x,
           CASE WHEN m.ret IS NOT NULL AND i.ew_ret IS NOT NULL THEN i.ew_ret END AS y
    FROM merged_daily m LEFT JOIN index_returns i ON i.date = m.date)
SELECT permno, date, CAST(count(y) OVER w AS INTEGER) AS n_pairs,
       CASE WHEN count(y) OVER w >= 100 AND var_samp(y) OVER w <> 0
            THEN covar_samp(x, y) OVER w / var_samp(y) OVER w END AS beta
FROM pairs
WINDOW w AS (PARTITION BY permno ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
"""

SIZE_DECILES_MONTHLY = "WITH " + MERGED_DAILY_CTE + """,
last AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, permno, abs(prc) * shrout * 1000 AS market_cap,
           row_number() OVER (PARTITION BY permno, date_trunc('month', date) ORDER BY date DESC) AS rn
    FROM merged_daily),
kept AS (SELECT month, permno, market_cap FROM last WHERE rn = 1 AND market_cap IS NOT NULL)
SELECT month, permno, market_cap,
       CAST(floor(10 * (row_number() OVER (PARTITION BY month ORDER BY market_cap, permno) - 1)
                  / count(*) OVER (PARTITION BY month)) + 1 AS INTEGER) AS decile
FROM kept
"""

INDUSTRY_RETURNS_MONTHLY = "WITH " + MONTHLY_CTE + "," + NAME_SPELLS_CTE + """,
names_as_of AS (
    SELECT m.permno, m.date, n.siccd
    FROM merged_daily m LEFT JOIN name_spells n
      ON n.permno = m.permno AND n.namedt <= m.date AND (n.nameenddt IS NULL OR m.date <= n.nameenddt)),
last_code AS (
    SELECT permno, month, CAST(siccd // 100 AS INTEGER) AS sic2 FROM (
        SELECT permno, CAST(date_trunc('month', date) AS DATE) AS month, siccd,
               row_number() OVER (PARTITION BY permno, date_trunc('month', date) ORDER BY date DESC) AS rn
        FROM names_as_of) x WHERE rn = 1)
SELECT l.sic2, r.month, count(*) AS n_securities, avg(r.ret_month) AS ew_ret
FROM monthly r LEFT JOIN last_code l ON l.permno = r.permno AND l.month = r.month
GROUP BY l.sic2, r.month
"""

EXCHANGE_COVERAGE_BY_YEAR = "WITH " + NAMES_AS_OF_CTE + """
SELECT exchcd, CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows, count(DISTINCT permno) AS n_securities
FROM names_as_of GROUP BY 1, 2
"""

SPLIT_FACTOR_CHECK = "WITH " + MERGED_DAILY_CTE + "," + STORED_DISTRIBUTIONS_CTE + """,
ev AS (
    SELECT e.permno, e.date, e.distcd, e.facshr,
           (SELECT m.cfacshr FROM merged_daily m WHERE m.permno = e.permno AND m.date < e.date
            ORDER BY m.date DESC LIMIT 1) AS cfacshr_before,
           (SELECT m.cfacshr FROM merged_daily m WHERE m.permno = e.permno AND m.date >= e.date
            ORDER BY m.date LIMIT 1) AS cfacshr_after
    FROM stored_distributions e WHERE e.facshr IS NOT NULL AND e.facshr <> 0)
SELECT permno, date, distcd, facshr, cfacshr_before, cfacshr_after, 1 + facshr AS expected_ratio,
       CASE WHEN cfacshr_before IS NOT NULL AND cfacshr_after IS NOT NULL AND cfacshr_after <> 0
            THEN abs(cfacshr_before / cfacshr_after - (1 + facshr)) <= 1e-6 * abs(1 + facshr) END AS consistent
FROM ev
"""

ANNUAL_DIVIDENDS = "WITH " + STORED_DISTRIBUTIONS_CTE + """
SELECT permno, CAST(year(date) AS INTEGER) AS year, count(*) AS n_dividends, sum(divamt) AS total_divamt
FROM stored_distributions WHERE divamt > 0 GROUP BY 1, 2
"""

CORPORATE_ACTION_COUNTS = "WITH " + STORED_DISTRIBUTIONS_CTE + """
SELECT permno, count(*) AS n_events, count(*) FILTER (WHERE divamt > 0) AS n_dividends,
       count(*) FILTER (WHERE facshr IS NOT NULL AND facshr <> 0) AS n_splits
FROM stored_distributions GROUP BY permno
"""

DELISTING_SUMMARY = "WITH " + STORED_DELISTINGS_CTE + """
SELECT CAST(year(dlstdt) AS INTEGER) AS year, dlstcd, count(*) AS n_delistings,
       count(*) FILTER (WHERE dlret IS NULL) AS n_missing_dlret, avg(dlret) AS mean_dlret
FROM stored_delistings GROUP BY 1, 2
"""

MEMBERSHIP_SUMMARY = "WITH " + STORED_SPELLS_CTE + """
SELECT count(*) AS n_spells, count(*) FILTER (WHERE ending IS NULL) AS n_current,
       count(DISTINCT permno) AS n_securities
FROM stored_spells
"""

STORED_FUNDAMENTALS_CTE = """
stored_funda AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gvkey, datadate, indfmt
            ORDER BY fyear DESC NULLS LAST, sale DESC NULLS LAST, cogs DESC NULLS LAST, xsga DESC NULLS LAST,
                     ebitda DESC NULLS LAST, ebit DESC NULLS LAST, nopi DESC NULLS LAST, pi DESC NULLS LAST,
                     ni DESC NULLS LAST, "at" DESC NULLS LAST, lt DESC NULLS LAST, ceq DESC NULLS LAST,
                     dltt DESC NULLS LAST, dlc DESC NULLS LAST, che DESC NULLS LAST, rect DESC NULLS LAST,
                     invt DESC NULLS LAST, oancf DESC NULLS LAST, ivncf DESC NULLS LAST, fincf DESC NULLS LAST,
                     capx DESC NULLS LAST, csho DESC NULLS LAST, prcc_f DESC NULLS LAST) AS rn
        FROM fundamentals_annual) r
    WHERE rn = 1)
"""

LATEST_STATEMENTS = "WITH " + STORED_FUNDAMENTALS_CTE + """
SELECT gvkey, indfmt, CAST(rank AS INTEGER) AS rank, datadate, fyear, sale, ni FROM (
    SELECT *, row_number() OVER (PARTITION BY gvkey, indfmt ORDER BY datadate DESC) AS rank FROM stored_funda) x
WHERE rank <= 5
"""

FUNDAMENTALS_RESTATEMENTS = """
SELECT gvkey, datadate, indfmt, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(sale) AS sale_min, max(sale) AS sale_max, min(ni) AS ni_min, max(ni) AS ni_max
FROM (SELECT *, count(*) AS n FROM fundamentals_annual GROUP BY ALL) v
GROUP BY gvkey, datadate, indfmt HAVING count(*) >= 2
"""

YEAR_SLICE = """
SELECT * FROM stock_daily WHERE date >= DATE '1997-01-01' AND date < DATE '1998-01-01'
"""

INGEST_DISTRIBUTIONS = "WITH " + STORED_DISTRIBUTIONS_CTE + "SELECT * FROM stored_distributions"
INGEST_DELISTINGS = "WITH " + STORED_DELISTINGS_CTE + "SELECT * FROM stored_delistings"
INGEST_SECURITY_NAMES = "WITH " + STORED_NAMES_CTE + "SELECT * FROM stored_names"
INGEST_INDEX_SPELLS = "WITH " + STORED_SPELLS_CTE + "SELECT * FROM stored_spells"
INGEST_FUNDAMENTALS_ANNUAL = "WITH " + STORED_FUNDAMENTALS_CTE + "SELECT * FROM stored_funda"

INGEST_FUNDAMENTALS_QUARTERLY = """
SELECT gvkey, datadate, fyearq, fqtr, indfmt, saleq, cogsq, xsgaq, niq, atq, ltq, ceqq, oancfq, capxq, cshoq, prccq
FROM fundamentals_quarterly
QUALIFY row_number() OVER (PARTITION BY gvkey, datadate, indfmt ORDER BY row_seq DESC) = 1
"""

EVENT_ADJUSTED_PRICES = "WITH " + MERGED_DAILY_CTE + "," + STORED_DISTRIBUTIONS_CTE + """,
events AS (
    SELECT permno, date AS ex_date, product(1 + coalesce(facpr, 0)) AS split, sum(coalesce(divamt, 0)) AS d
    FROM stored_distributions GROUP BY 1, 2),
priced AS (
    SELECT e.*, (SELECT arg_max(abs(m.prc), m.date) FROM merged_daily m
                 WHERE m.permno = e.permno AND m.date < e.ex_date AND m.prc IS NOT NULL) AS p
    FROM events e),
factors AS (
    SELECT m.permno, m.date, any_value(abs(m.prc)) AS price, coalesce(product(e.split), 1) AS price_factor,
           coalesce(product(CASE WHEN 0 < d AND d < p THEN 1 - d / p ELSE 1 END), 1) AS dividend_factor
    FROM merged_daily m LEFT JOIN priced e ON e.permno = m.permno AND e.ex_date > m.date GROUP BY 1, 2)
SELECT permno, date, price_factor, price / nullif(price_factor, 0) AS adj_prc, dividend_factor,
       price / nullif(price_factor, 0) * dividend_factor AS total_prc
FROM factors
"""

INDEX_SIZE_AND_TURNOVER = """
WITH days AS (
    SELECT start AS date FROM index_spells UNION SELECT ending + 1 FROM index_spells WHERE ending IS NOT NULL),
states AS (
    SELECT d.date, s.permno, coalesce(bool_or(s.start <= d.date AND (s.ending IS NULL OR s.ending >= d.date)), false) AS now,
           coalesce(bool_or(s.start <= d.date - 1 AND (s.ending IS NULL OR s.ending >= d.date - 1)), false) AS before
    FROM days d CROSS JOIN index_spells s GROUP BY 1, 2)
SELECT date, count(*) FILTER (now) AS n_members, count(*) FILTER (now AND NOT before) AS n_joined, count(*) FILTER (before AND NOT now) AS n_left
FROM states GROUP BY date HAVING n_joined + n_left > 0
"""
