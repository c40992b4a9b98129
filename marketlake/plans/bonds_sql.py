"""SQL stating what the bond and option jobs return (DuckDB, raw tables as views under their names)."""

LATEST_REPORTS_CTE = """
latest_reports AS (
    SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr, y2 AS yld_pt, side, asof_cd, trc_st,
           CAST(year(trd_exctn_dt) AS INTEGER) AS year
    FROM (SELECT *, CASE WHEN isnan(yld_pt) THEN NULL ELSE yld_pt END AS y2,
                 row_number() OVER (PARTITION BY cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr
                                    ORDER BY msg_seq DESC) AS rn
          FROM bond_trades) r
    WHERE rn = 1)
"""

VALID_TRADES_CTE = LATEST_REPORTS_CTE + """,
valid AS (
    SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr, yld_pt, side, asof_cd,
           CASE WHEN asof_cd IS NULL THEN 'same_day' WHEN asof_cd = 'A' THEN 'late'
                WHEN asof_cd = 'W' THEN 'when_issued' END AS report_timing
    FROM latest_reports WHERE trc_st = 'T')
"""

INGEST_BOND_TRADES = "WITH " + LATEST_REPORTS_CTE + "SELECT * FROM latest_reports"

INGEST_BOND_ISSUES = "SELECT * FROM bond_issues"

VALID_BOND_TRADES = "WITH " + VALID_TRADES_CTE + "SELECT * FROM valid"

BOND_DAILY_VWAP = "WITH " + VALID_TRADES_CTE + """
SELECT cusip_id, trd_exctn_dt, count(*) AS n_trades, sum(entrd_vol_qt) AS total_par,
       sum(rptd_pr * entrd_vol_qt) / sum(entrd_vol_qt) AS vwap,
       (array_agg(rptd_pr ORDER BY trd_exctn_tm DESC, rptd_pr DESC))[1] AS last_price
FROM valid GROUP BY 1, 2
"""

BOND_VOLUME_BY_TYPE_MONTH = "WITH " + VALID_TRADES_CTE + """,
issue AS (
    SELECT cusip, bond_type FROM (
        SELECT *, row_number() OVER (PARTITION BY cusip ORDER BY issue_id DESC) AS rn FROM bond_issues) x
    WHERE rn = 1)
SELECT i.bond_type, CAST(date_trunc('month', v.trd_exctn_dt) AS DATE) AS month, count(*) AS n_trades,
       sum(v.entrd_vol_qt) AS total_par, count(DISTINCT v.cusip_id) AS n_bonds
FROM valid v LEFT JOIN issue i ON i.cusip = v.cusip_id
GROUP BY 1, 2
"""

BOND_REPORT_STATUS_SUMMARY = "WITH " + VALID_TRADES_CTE + """,
per_year AS (
    SELECT CAST(year(trd_exctn_dt) AS INTEGER) AS year, count(*) AS n_reports,
           count(*) FILTER (WHERE trc_st = 'T') AS n_trades, count(*) FILTER (WHERE trc_st = 'C') AS n_cancels,
           count(*) FILTER (WHERE trc_st = 'R') AS n_reversals, count(*) FILTER (WHERE asof_cd = 'A') AS n_late,
           count(*) - count(DISTINCT msg_seq) AS n_resent
    FROM bond_trades GROUP BY 1),
v AS (SELECT CAST(year(trd_exctn_dt) AS INTEGER) AS year, count(*) AS n_valid FROM valid GROUP BY 1)
SELECT p.*, coalesce(v.n_valid, 0) AS n_valid FROM per_year p LEFT JOIN v USING (year)
"""

STORED_QUOTES_CTE = """
stored_quotes AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY secid, date, exdate, cp_flag, strike_price
            ORDER BY best_bid DESC NULLS LAST, best_offer DESC NULLS LAST, volume DESC NULLS LAST,
                     open_interest DESC NULLS LAST, impl_volatility DESC NULLS LAST, delta DESC NULLS LAST,
                     gamma DESC NULLS LAST, vega DESC NULLS LAST, theta DESC NULLS LAST) AS rn
        FROM option_quotes) r
    WHERE rn = 1)
"""

INGEST_OPTION_QUOTES = "WITH " + STORED_QUOTES_CTE + """
SELECT *, CAST(year(date) AS INTEGER) AS year FROM stored_quotes
"""

OPTION_DAILY_SUMMARY = "WITH " + STORED_QUOTES_CTE + """
SELECT secid, date, count(*) AS n_quotes,
       coalesce(sum(volume) FILTER (WHERE cp_flag = 'C'), 0) AS call_volume,
       coalesce(sum(volume) FILTER (WHERE cp_flag = 'P'), 0) AS put_volume,
       coalesce(sum(open_interest) FILTER (WHERE cp_flag = 'C'), 0) AS call_oi,
       coalesce(sum(open_interest) FILTER (WHERE cp_flag = 'P'), 0) AS put_oi,
       CASE WHEN coalesce(sum(volume) FILTER (WHERE cp_flag = 'C'), 0) <> 0
            THEN coalesce(sum(volume) FILTER (WHERE cp_flag = 'P'), 0)
                 / sum(volume) FILTER (WHERE cp_flag = 'C') END AS pc_volume_ratio
FROM stored_quotes GROUP BY 1, 2
"""

OPTION_QUOTE_QUALITY = "WITH " + STORED_QUOTES_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_quotes,
       count(*) FILTER (WHERE best_bid > best_offer) AS n_crossed,
       count(*) FILTER (WHERE best_bid = 0) AS n_zero_bid,
       count(*) FILTER (WHERE impl_volatility IS NULL) AS n_missing_iv
FROM stored_quotes GROUP BY 1
"""

OPTION_ATM_IV_TERM = "WITH " + STORED_QUOTES_CTE + """
SELECT secid, date, exdate, CAST(exdate - date AS INTEGER) AS days_to_expiry, strike_price / 1000 AS atm_strike,
       delta AS atm_delta, impl_volatility AS atm_iv
FROM (SELECT *, row_number() OVER (PARTITION BY secid, date, exdate
                                   ORDER BY abs(delta - 0.5), strike_price) AS rn
      FROM stored_quotes
      WHERE cp_flag = 'C' AND impl_volatility IS NOT NULL AND delta IS NOT NULL) x
WHERE rn = 1
"""

INGEST_TREASURY_QUOTES = """
SELECT kycrspid, caldt, CASE WHEN NOT isnan(tdyld) THEN tdyld END AS tdyld, tdprc, tdduratn, tdaccint, tdbid, tdask, tdmat,
       tdnomprc, CAST(year(caldt) AS INTEGER) AS year
FROM treasury_quotes
QUALIFY row_number() OVER (PARTITION BY kycrspid, caldt ORDER BY row_seq DESC) = 1
"""

BOND_CREDIT_SPREADS = "WITH " + VALID_TRADES_CTE + """,
quotes AS (SELECT * FROM (""" + INGEST_TREASURY_QUOTES + """) q WHERE tdyld IS NOT NULL AND tdmat IS NOT NULL),
issue_of AS (SELECT cusip, arg_min(maturity, issue_id) AS maturity FROM bond_issues WHERE maturity IS NOT NULL OR issue_id IN
             (SELECT min(issue_id) FROM bond_issues GROUP BY cusip) GROUP BY cusip)
SELECT v.cusip_id, v.trd_exctn_dt, v.trd_exctn_tm, v.entrd_vol_qt, v.rptd_pr, v.yld_pt, i.maturity,
       CASE WHEN i.maturity IS NOT NULL THEN q.kycrspid END AS benchmark_id,
       CASE WHEN i.maturity IS NOT NULL THEN q.tdyld END AS benchmark_yield,
       CASE WHEN i.maturity IS NOT NULL THEN v.yld_pt - q.tdyld END AS spread
FROM valid v LEFT JOIN issue_of i ON i.cusip = v.cusip_id LEFT JOIN quotes q ON q.caldt = v.trd_exctn_dt
QUALIFY row_number() OVER (PARTITION BY v.cusip_id, v.trd_exctn_dt, v.trd_exctn_tm, v.entrd_vol_qt, v.rptd_pr
                           ORDER BY abs(date_diff('day', i.maturity, q.tdmat)), q.tdmat, q.kycrspid) = 1
"""

BOND_MONTHLY_RETURNS = "WITH " + VALID_TRADES_CTE + """,
days AS (SELECT cusip_id, trd_exctn_dt AS d, sum(rptd_pr * entrd_vol_qt) / sum(entrd_vol_qt) AS vwap FROM valid GROUP BY 1, 2),
prices AS (
    SELECT cusip_id, CAST(date_trunc('month', d) AS DATE) AS month, max(d) AS price_date, arg_max(vwap, d) AS price FROM days GROUP BY 1, 2),
terms AS (SELECT * FROM bond_issues QUALIFY row_number() OVER (PARTITION BY cusip ORDER BY issue_id) = 1),
paid AS (SELECT cusip, coupon / 2 AS half, CAST(maturity - to_months(CAST(6 * k AS INTEGER)) AS DATE) AS day FROM terms, range(400) r(k) WHERE maturity IS NOT NULL),
valued AS (
    SELECT p.*, t.coupon / 2 AS half, (SELECT max(day) FROM paid WHERE cusip = p.cusip_id AND day <= p.price_date) AS since,
           (SELECT min(day) FROM paid WHERE cusip = p.cusip_id AND day > p.price_date) AS upto, t.maturity
    FROM prices p LEFT JOIN terms t ON t.cusip = p.cusip_id),
accrued AS (SELECT *, CASE WHEN price_date < maturity THEN half * (price_date - since) / (upto - since) END AS accrued FROM valued),
pairs AS (
    SELECT b.*, a.price + a.accrued AS before,
           CASE WHEN b.price_date < b.maturity THEN b.half * (SELECT count(*) FROM paid WHERE cusip = b.cusip_id AND day > a.price_date AND day <= b.price_date) END AS interest
    FROM accrued a JOIN accrued b ON a.cusip_id = b.cusip_id AND b.month = a.month + INTERVAL 1 MONTH)
SELECT cusip_id, month, price_date, price, accrued, interest, (price + accrued + interest) / nullif(before, 0) - 1 AS ret FROM pairs
"""


def _yield_at(months: int) -> str:
    day = f"CAST(caldt + INTERVAL {months} MONTH AS DATE)"
    low, high = f"max(tdmat) FILTER (tdmat <= {day})", f"min(tdmat) FILTER (tdmat >= {day})"
    y_low, y_high = f"arg_max(y, tdmat) FILTER (tdmat <= {day})", f"arg_min(y, tdmat) FILTER (tdmat >= {day})"
    return f"CASE WHEN {low} = {high} THEN {y_low} ELSE {y_low} + ({y_high} - {y_low}) * ({day} - {low}) / nullif({high} - {low}, 0) END"


TREASURY_YIELD_CURVE = f"""
WITH quotes AS (SELECT * FROM treasury_quotes QUALIFY row_number() OVER (PARTITION BY kycrspid, caldt ORDER BY row_seq DESC) = 1),
points AS (SELECT caldt, tdmat, avg(tdyld) AS y FROM quotes WHERE NOT isnan(tdyld) AND tdmat > caldt GROUP BY 1, 2),
curve AS (SELECT caldt, {_yield_at(3)} AS y_3m, {_yield_at(24)} AS y_2y, {_yield_at(60)} AS y_5y, {_yield_at(120)} AS y_10y,
                 {_yield_at(360)} AS y_30y FROM points GROUP BY caldt)
SELECT *, y_10y - y_2y AS slope_10y_2y, y_10y - y_3m AS slope_10y_3m FROM curve
"""

OPTION_VOLATILITY_INDEX = "WITH " + STORED_QUOTES_CTE + """,
q AS (SELECT secid, date, exdate, cp_flag, strike_price / 1000 AS k, (best_bid + best_offer) / 2 AS price FROM stored_quotes
      WHERE exdate > date AND strike_price > 0 AND 0 < best_bid AND best_bid <= best_offer),
both_sides AS (SELECT c.secid, c.date, c.exdate, c.k, c.price AS call, p.price AS put FROM q c JOIN q p USING (secid, date, exdate, k)
               WHERE c.cp_flag = 'C' AND p.cp_flag = 'P'),
fwd AS (SELECT secid, date, exdate, k + call - put AS f FROM both_sides
        QUALIFY row_number() OVER (PARTITION BY secid, date, exdate ORDER BY round(abs(call - put), 6), k) = 1),
centre AS (SELECT secid, date, exdate, f, max(k) AS k0 FROM both_sides JOIN fwd USING (secid, date, exdate) WHERE k <= f GROUP BY ALL),
used AS (SELECT secid, date, exdate, k, f, k0, avg(price) AS price FROM q JOIN centre USING (secid, date, exdate)
         WHERE (cp_flag = 'P' AND k <= k0) OR (cp_flag = 'C' AND k >= k0) GROUP BY ALL),
spaced AS (SELECT *, lag(k) OVER e AS below, lead(k) OVER e AS above FROM used WINDOW e AS (PARTITION BY secid, date, exdate ORDER BY k)),
v AS (SELECT secid, date, exdate - date AS days,
             2 * sum(coalesce((above - below) / 2, above - k, k - below) * price / k ^ 2) - (any_value(f) / any_value(k0) - 1) ^ 2 AS v
      FROM spaced GROUP BY secid, date, exdate HAVING count(*) > 1),
a AS (SELECT * FROM v WHERE days <= 30 QUALIFY row_number() OVER (PARTITION BY secid, date ORDER BY days DESC) = 1),
b AS (SELECT * FROM v WHERE days > 30 QUALIFY row_number() OVER (PARTITION BY secid, date ORDER BY days) = 1),
mid AS (SELECT secid, date, a.v + (b.v - a.v) * (30 - a.days) / (b.days - a.days) AS v FROM a JOIN b USING (secid, date))
SELECT secid, date, CASE WHEN v >= 0 THEN 100 * sqrt(v * 365 / 30) END AS vol_index FROM mid
"""
