"""SQL stating what the jobs over stored tables return, written for DuckDB over the raw tables registered as views
under their own names."""

from marketlake.plans.bonds_sql import STORED_QUOTES_CTE, VALID_TRADES_CTE
from marketlake.plans.equities_sql import MERGED_DAILY_CTE, STORED_DELISTINGS_CTE, STORED_DISTRIBUTIONS_CTE, STORED_SPELLS_CTE

_CLEAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("ret", "retx", "prc", "vol", "shrout", "cfacshr"))
_VALUES = "(ret, retx, prc, vol, shrout, cfacshr)"

STOCK_DAILY_HISTORY = f"""
WITH sent AS (
    SELECT permno, date, batch_no, {_CLEAN} FROM stock_daily
    QUALIFY row_number() OVER (PARTITION BY permno, date, batch_no ORDER BY row_seq DESC) = 1),
changes AS (
    SELECT * FROM sent WINDOW k AS (PARTITION BY permno, date ORDER BY batch_no)
    QUALIFY lag(batch_no) OVER k IS NULL OR lag({_VALUES}) OVER k IS DISTINCT FROM {_VALUES})
SELECT permno, date, batch_no AS from_batch, lead(batch_no) OVER (PARTITION BY permno, date ORDER BY batch_no) AS to_batch,
       ret, retx, prc, vol, shrout, cfacshr, CAST(year(date) AS INTEGER) AS year
FROM changes
"""

_OLD_CTE = MERGED_DAILY_CTE.replace("merged_daily", "old_daily").replace("FROM stock_daily)", "FROM stock_daily WHERE batch_no <= 5)")

STORED_TABLE_DIFF = "WITH " + MERGED_DAILY_CTE + "," + _OLD_CTE + """,
both_tables AS (
    SELECT permno, date, o.permno IS NOT NULL AND o.date IS NOT NULL AS in_old, n.date IS NOT NULL AS in_new,
           concat_ws(',', """ + ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END"
                                         for c in ("ret", "retx", "prc", "vol", "shrout", "cfacshr")) + """) AS names
    FROM old_daily o FULL JOIN merged_daily n USING (permno, date))
SELECT permno, date, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN names END AS changed_columns
FROM both_tables WHERE NOT in_old OR NOT in_new OR names <> ''
"""

AUDIT_STORED_TABLES = ("WITH " + ", ".join((MERGED_DAILY_CTE, STORED_DISTRIBUTIONS_CTE, STORED_DELISTINGS_CTE, STORED_SPELLS_CTE, STORED_QUOTES_CTE, VALID_TRADES_CTE)) + """,
checks AS (
    SELECT 'price_without_name' AS check_name, NOT EXISTS (SELECT 1 FROM security_names n WHERE n.permno = m.permno AND n.namedt <= m.date) AS failed
    FROM merged_daily m
    UNION ALL SELECT 'price_after_delisting', coalesce(m.date > (SELECT max(dlstdt) FROM delistings d WHERE d.permno = m.permno), false) FROM merged_daily m
    UNION ALL SELECT 'event_without_price', NOT EXISTS (SELECT 1 FROM merged_daily m WHERE m.permno = e.permno AND m.date = e.date)
    FROM stored_distributions e
    UNION ALL SELECT 'delisting_without_price', NOT EXISTS (SELECT 1 FROM merged_daily m WHERE m.permno = d.permno AND m.date <= d.dlstdt)
    FROM stored_delistings d
    UNION ALL SELECT 'member_without_price', NOT EXISTS (SELECT 1 FROM merged_daily m WHERE m.permno = s.permno AND m.date >= s.start
                                                         AND (s.ending IS NULL OR m.date <= s.ending))
    FROM stored_spells s
    UNION ALL SELECT 'trade_without_issue', NOT EXISTS (SELECT 1 FROM bond_issues i WHERE i.cusip = v.cusip_id) FROM valid v
    UNION ALL SELECT 'trade_after_maturity', coalesce(v.trd_exctn_dt > (SELECT max(maturity) FROM bond_issues i WHERE i.cusip = v.cusip_id), false)
    FROM valid v
    UNION ALL SELECT 'quote_after_expiry', date > exdate FROM stored_quotes)
SELECT check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed FROM checks GROUP BY 1
""")
