"""SQL stating what the research jobs return (DuckDB, raw tables as views under their names)."""

from marketlake.plans.equities_sql import DAR_CTE, INGEST_FUNDAMENTALS_QUARTERLY, MONTHLY_CTE, STORED_NAMES_CTE
from marketlake.plans.series_sql import VINTAGE_SERIES_CTE

_MEMBER = """EXISTS (SELECT 1 FROM index_spells s WHERE s.permno = {row}.permno AND s.start <= {day}
        AND (s.ending IS NULL OR {day} <= s.ending))"""

BUILD_RESEARCH_PANEL = "WITH " + DAR_CTE + "," + STORED_NAMES_CTE + """
SELECT d.permno, d.date, d.ret_adj, abs(d.prc) AS price, abs(d.prc) * d.shrout * 1000 AS market_cap,
       n.ticker, n.comnam, n.exchcd, n.shrcd, n.siccd, CAST(year(d.date) AS INTEGER) AS year
FROM dar d ASOF LEFT JOIN stored_names n ON n.permno = d.permno AND d.date >= n.namedt
WHERE """ + _MEMBER.format(row="d", day="d.date")

MOMENTUM_DECILE_BACKTEST = "WITH " + MONTHLY_CTE + """,
whole AS (
    SELECT t.permno, t.month, round(product(1 + p.ret_month) - 1, 9) AS signal
    FROM monthly t JOIN monthly p ON p.permno = t.permno AND p.month < t.month AND p.month >= t.month - INTERVAL 11 MONTH
    GROUP BY 1, 2 HAVING count(*) = 11),
ranked AS (
    SELECT w.*, CAST(floor(10 * (row_number() OVER (PARTITION BY month ORDER BY signal, permno) - 1)
                           / count(*) OVER (PARTITION BY month)) + 1 AS INTEGER) AS decile
    FROM whole w WHERE """ + _MEMBER.format(row="w", day="last_day(w.month)") + """)
SELECT CAST(r.month + INTERVAL 1 MONTH AS DATE) AS month, r.decile, count(*) AS n_selected, count(h.permno) AS n_returns,
       avg(h.ret_month) AS ew_ret
FROM ranked r LEFT JOIN monthly h ON h.permno = r.permno AND h.month = r.month + INTERVAL 1 MONTH
GROUP BY 1, 2 HAVING count(h.permno) > 0
"""

FUNDAMENTAL_RATIOS = "WITH q AS (" + INGEST_FUNDAMENTALS_QUARTERLY + """),
years AS (
    SELECT q.gvkey, q.datadate, q.indfmt, any_value(q.prccq * q.cshoq) AS market_cap, any_value(q.ceqq) AS ceqq,
           CAST(count(*) AS INTEGER) AS n_quarters,
           CASE WHEN count(*) = 4 AND count(p.saleq) = 4 THEN sum(p.saleq) END AS sale_ttm,
           CASE WHEN count(*) = 4 AND count(p.niq) = 4 THEN sum(p.niq) END AS ni_ttm
    FROM q JOIN q p ON p.gvkey = q.gvkey AND p.indfmt = q.indfmt AND p.datadate <= q.datadate
         AND p.datadate >= date_trunc('month', q.datadate) - INTERVAL 11 MONTH
    GROUP BY 1, 2, 3)
SELECT gvkey, datadate, indfmt, n_quarters, sale_ttm, ni_ttm, market_cap, ni_ttm / nullif(sale_ttm, 0) AS net_margin,
       ni_ttm / nullif(ceqq, 0) AS roe, market_cap / nullif(ni_ttm, 0) AS pe, market_cap / nullif(ceqq, 0) AS pb
FROM years
"""

BUILD_MACRO_PANEL = "WITH " + VINTAGE_SERIES_CTE + """,
v AS (SELECT * FROM vintage_series WHERE dataset LIKE 'macro.%'),
ends AS (SELECT CAST(last_day(m) AS DATE) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', min(realtime_start)), max(realtime_start), INTERVAL 1 MONTH)) AS m FROM v)),
known AS (
    SELECT month_end, series_code, dataset, date, arg_max(value, realtime_start) AS value
    FROM ends JOIN v ON realtime_start <= month_end AND month_end <= realtime_end
    WHERE month_end <= (SELECT max(realtime_start) FROM v) GROUP BY ALL),
newest AS (SELECT month_end, series_code, dataset, max(date) AS obs_date, arg_max(value, date) AS value FROM known GROUP BY ALL),
both_years AS (
    SELECT n.*, (SELECT arg_max(k.value, k.date) FROM known k WHERE k.month_end = n.month_end AND k.series_code = n.series_code
                 AND k.date > n.obs_date - INTERVAL 13 MONTH AND k.date <= n.obs_date - INTERVAL 12 MONTH) AS value_12m_ago
    FROM newest n)
SELECT *, value / nullif(value_12m_ago, 0) - 1 AS growth_12m FROM both_years
"""
