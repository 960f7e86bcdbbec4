"""Reference SQL of the jobs, in DuckDB's dialect, over views named after the extracts.

Each constant states in plain SQL what the job of the same name returns for
the standard run (period 2026-02-01 to 2026-03-01, rate 4%).  Tests run both
and compare.  The SQL favours clarity over speed: it is a specification.
"""

from __future__ import annotations

_FX = """
fx(currency, rate) AS (VALUES
  ('usd', 1.0000::DECIMAL(9,4)), ('eur', 1.18::DECIMAL(9,4)), ('gbp', 1.37::DECIMAL(9,4)),
  ('chf', 1.29::DECIMAL(9,4)), ('nok', 0.103::DECIMAL(9,4)), ('sek', 0.112::DECIMAL(9,4)),
  ('mxn', 0.057::DECIMAL(9,4)), ('jpy', 0.0066::DECIMAL(9,4)), ('dkk', 0.159::DECIMAL(9,4)))"""

_P0, _P1 = "TIMESTAMP '2026-02-01 00:00:00'", "TIMESTAMP '2026-03-01 00:00:00'"


_BAD_FEE_ORDERS = """SELECT order_id FROM order_attrs WHERE attr_key = 'consultationFee'
      AND NOT COALESCE(regexp_full_match(trim(decode(attr_value)), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)"""


def _ctes(start: str = _P0, end: str = _P1, live: str = "deleted_at IS NULL", lenient: bool = False,
          lenient_partner: bool = False) -> str:
    """Shared building blocks: every step of both channels, as named subqueries.

    ``lenient`` leaves out direct rows that would stop a run (placeholder or
    unresolved users, invalid consultation fees, kept rows without a customer).
    """
    skip_rows = (f"""
    AND w.sales_user_id >= 0 AND w.sales_user_id IN (SELECT user_id FROM sstaff)
    AND o.order_id NOT IN ({_BAD_FEE_ORDERS})""" if lenient else "")
    skip_chosen = "WHERE ch.customer_id IS NOT NULL" if lenient else ""
    skip_partner_rows = ("""
    AND w.sales_user_id IS NOT NULL AND w.sales_user_id >= 0 AND s.role_id IS NOT NULL"""
                         if lenient_partner else "")
    skip_partner_known = "WHERE d.customer_id IS NOT NULL OR d.profit IS NULL" if lenient_partner else ""
    return f"""WITH {_FX},
live_p AS (
  SELECT DISTINCT apply_id, charge_id, amount, created_at FROM payments
  WHERE ({live}) AND created_at >= {start} AND created_at < {end}),
pay_usd AS (
  SELECT p.apply_id, p.charge_id, c.order_id, lower(c.currency) AS currency, p.amount, p.created_at,
         p.amount * f.rate AS amount_usd
  FROM live_p p LEFT JOIN charges c ON c.charge_id = p.charge_id
  LEFT JOIN fx f ON f.currency = lower(c.currency)),
rev AS (
  SELECT order_id,
         SUM(COALESCE(CASE WHEN amount_usd >= 0 THEN amount_usd END, 0)) AS rp,
         SUM(COALESCE(CASE WHEN amount_usd < 0 THEN amount_usd END, 0)) AS rr
  FROM pay_usd WHERE order_id IS NOT NULL GROUP BY order_id),
names AS (SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM customers),
sstaff AS (SELECT user_id, role_id, name FROM staff WHERE role = 'sales' AND role_id IS NOT NULL),
sbx AS (
  SELECT DISTINCT CAST(trim(customer_id) AS BIGINT) AS customer_id FROM sandbox_customers
  WHERE regexp_full_match(trim(customer_id), '[0-9]+')),
dorders AS (
  SELECT o.order_id, o.sample_id, o.customer_id, o.patient_id, o.created_date,
         COALESCE(n.customer_name, 'Direct Order') AS customer_name, w.sales_user_id
  FROM sales_orders o JOIN rev r ON r.order_id = o.order_id
  JOIN order_owner w ON w.billing_order_id = CAST(o.order_id AS VARCHAR)
  LEFT JOIN names n ON n.customer_id = o.customer_id
  WHERE o.charge_method IS NOT NULL AND o.charge_method <> 'partner' AND o.sample_id IS NOT NULL
    AND w.sales_user_id IS NOT NULL{skip_rows}),
powner AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(trim(billing_order_id), '^([0-9]+)', 1), '') AS BIGINT) AS oid,
         sales_user_id FROM order_owner),
porders AS (
  SELECT o.order_id, o.sample_id, o.customer_id, o.patient_id, o.created_date, o.barcode,
         n.customer_name, w.sales_user_id, s.role_id AS sales_role_id
  FROM sales_orders o LEFT JOIN powner w ON w.oid = o.order_id
  LEFT JOIN sstaff s ON s.user_id = w.sales_user_id
  LEFT JOIN names n ON n.customer_id = o.customer_id
  WHERE o.charge_method = 'partner' AND o.created_date >= {start} AND o.created_date < {end}
    AND COALESCE(o.note, '') <> 'redraw' AND o.sample_id IS NOT NULL{skip_partner_rows}),
sample_counts AS (SELECT sample_id, COUNT(DISTINCT order_id) AS orders_in_sample FROM dorders GROUP BY sample_id),
chosen AS (
  SELECT d.*, sc.orders_in_sample FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY order_id, sales_user_id) AS rn FROM dorders) d
  JOIN sample_counts sc ON sc.sample_id = d.sample_id WHERE d.rn = 1),
cls AS (
  SELECT order_id, bool_or(item_type_id = 30001) AS has_30001, bool_or(item_type_id = 30003) AS has_30003,
         bool_or(item_type_id > 30000 AND item_type_id < 31000 AND item_type_id NOT IN (30001, 30003))
           AS has_other_special,
         COALESCE(SUM(markup), 0) AS total_markup
  FROM order_items GROUP BY order_id),
cf_rows AS (
  SELECT seq, order_id, decode(attr_value) AS value_text,
         CASE WHEN regexp_full_match(trim(decode(attr_value)), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(trim(decode(attr_value)) AS DECIMAL(24,6)) END AS fee
  FROM order_attrs WHERE attr_key = 'consultationFee'),
cf AS (
  SELECT order_id, fee AS consultation_fee FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn FROM cf_rows) WHERE rn = 1),
cq AS (
  SELECT order_id, COALESCE(total, 0) AS concierge_fee FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn FROM concierge_fees) WHERE rn = 1),
adj0 AS (
  SELECT r.order_id, r.rp, r.rr,
         COALESCE(c.has_30001, false) AS h1, COALESCE(c.has_30003, false) AS h3,
         COALESCE(c.has_other_special, false) AS ho,
         COALESCE(c.total_markup, 0) AS mk, COALESCE(f.consultation_fee, 0) AS cfee,
         COALESCE(q.concierge_fee, 0) AS qfee
  FROM (SELECT DISTINCT order_id FROM dorders) o JOIN rev r ON r.order_id = o.order_id
  LEFT JOIN cls c ON c.order_id = o.order_id LEFT JOIN cf f ON f.order_id = o.order_id
  LEFT JOIN cq q ON q.order_id = o.order_id),
adj1 AS (
  SELECT *,
    CASE WHEN rp + rr > 0 AND h1 THEN rp - 1051 WHEN rp + rr > 0 AND h3 THEN rp - 101
         WHEN rp + rr > 0 AND ho THEN 0 ELSE rp END AS p1,
    CASE WHEN rp + rr > 0 AND NOT h1 AND NOT h3 AND ho THEN 0 ELSE rr END AS r1
  FROM adj0),
adj AS (
  SELECT order_id,
    CASE WHEN p1 + r1 > 0 THEN p1 - mk - cfee - qfee ELSE p1 END AS revenue_payment,
    r1 AS revenue_refund,
    CASE WHEN h1 THEN 1051 WHEN h3 THEN 101 ELSE 0 END AS special_deduction,
    mk AS total_markup, cfee AS consultation_fee, qfee AS concierge_fee,
    concat_ws('; ',
      CASE WHEN h1 THEN '$1051.00 Nutrition' WHEN h3 THEN '$101.00 Skincare' END,
      CASE WHEN mk > 0 THEN '$' || CAST(CAST(mk AS DECIMAL(30,2)) AS VARCHAR) || ' Markup' END,
      CASE WHEN cfee > 0 THEN '$' || CAST(CAST(cfee AS DECIMAL(30,2)) AS VARCHAR) || ' Consultation Fee' END,
      CASE WHEN qfee > 0 THEN '$' || CAST(CAST(qfee AS DECIMAL(30,2)) AS VARCHAR) || ' Concierge Fee' END)
      AS comment
  FROM adj1),
rules AS (
  SELECT role_id, customer_id, SUM(ratio) AS total_percent,
         COALESCE(SUM(CASE WHEN to_sales <> 0 THEN ratio END), 0) AS pct_others,
         arg_max(to_sales, seq) FILTER (WHERE to_sales <> 0) AS last_recipient,
         arg_min(to_sales, seq) FILTER (WHERE to_sales <> 0) AS first_recipient,
         COUNT(*) AS n_rules
  FROM split_rules GROUP BY role_id, customer_id),
dc0 AS (
  SELECT ch.order_id, ch.sample_id, ch.customer_id, ch.patient_id, ch.created_date, ch.customer_name,
         ch.sales_user_id, s.role_id AS sales_role_id,
         COALESCE(ch.customer_id IN (SELECT customer_id FROM sbx), false) AS is_sandbox,
         a.revenue_payment AS p, a.revenue_refund AS r, a.comment
  FROM chosen ch JOIN adj a ON a.order_id = ch.order_id
  LEFT JOIN sstaff s ON s.user_id = ch.sales_user_id
  {skip_chosen}),
dc1 AS (
  SELECT d.*,
    CASE WHEN sp.role_id IS NOT NULL THEN 'specific' WHEN g.role_id IS NOT NULL THEN 'general' ELSE 'none' END
      AS rule_kind,
    CASE WHEN sp.role_id IS NOT NULL THEN sp.total_percent ELSE g.total_percent END AS tp,
    CASE WHEN sp.role_id IS NOT NULL THEN sp.pct_others ELSE g.pct_others END AS po,
    CASE WHEN sp.role_id IS NOT NULL THEN sp.last_recipient ELSE g.last_recipient END AS lr
  FROM dc0 d
  LEFT JOIN rules sp ON sp.role_id = d.sales_role_id AND sp.customer_id = d.customer_id
  LEFT JOIN rules g ON g.role_id = d.sales_role_id AND g.customer_id IS NULL),
dc2 AS (
  SELECT *, CAST(CAST(p + r AS DECIMAL(24,6)) * 0.04 AS DECIMAL(22,8)) AS base FROM dc1),
dcomm AS (
  SELECT order_id, sample_id, customer_id, patient_id, created_date, customer_name, sales_user_id,
    sales_role_id, is_sandbox, rule_kind,
    CASE WHEN is_sandbox THEN 0 ELSE p END AS revenue_payment,
    CASE WHEN is_sandbox THEN 0 ELSE r END AS revenue_refund,
    CASE WHEN is_sandbox THEN 0 ELSE base END AS commission_from_revenue,
    CASE WHEN is_sandbox THEN 0
         ELSE COALESCE(base * CAST(tp * 0.01 AS DECIMAL(10,4)), 0) END AS commission_paid_total,
    CASE WHEN is_sandbox THEN 0
         ELSE COALESCE(base * CAST(po * 0.01 AS DECIMAL(10,4)), 0) END AS commission_paid_to_senior,
    CASE WHEN is_sandbox THEN 0 ELSE lr END AS senior_sales_id,
    CASE WHEN is_sandbox THEN 'sandbox customer - commission forced to $0' ELSE comment END AS comment
  FROM dc2),
seniors AS (
  SELECT x.role_id,
    CASE WHEN x.role_id IN (0, 7, 13, 31) THEN x.role_id ELSE COALESCE(g.first_recipient, 0) END AS senior_sales_id
  FROM (SELECT DISTINCT role_id FROM sstaff) x
  LEFT JOIN rules g ON g.role_id = x.role_id AND g.customer_id IS NULL),
droster AS (
  SELECT user_id AS new_sales_id, role_id AS sales_id, name AS sales_name FROM sstaff
  WHERE user_id IN (SELECT sales_user_id FROM dorders)),
prw AS (
  SELECT barcode, attempt, status, body,
    CASE WHEN status BETWEEN 200 AND 299 THEN true
         WHEN status IS NULL OR status BETWEEN 500 AND 599 THEN attempt >= 5 ELSE true END AS decides
  FROM (SELECT DISTINCT barcode, attempt, status, body FROM profit_responses)),
bodies AS (SELECT DISTINCT body FROM profit_responses WHERE status BETWEEN 200 AND 299),
bj AS (
  SELECT body, TRY_CAST(body AS JSON) AS j FROM bodies),
bjt AS (SELECT body, j, json_type(j) AS t FROM bj),
pick AS (
  SELECT body, t, j,
    CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
         WHEN t <> 'OBJECT' OR t IS NULL THEN 'failure'
         WHEN json_type(j, '$.data') IS NOT NULL AND json_type(j, '$.data') <> 'NULL' THEN 'data'
         WHEN json_type(j, '$.profit') IS NOT NULL AND json_type(j, '$.profit') <> 'NULL' THEN 'profit'
         WHEN json_type(j, '$.labProfit') IS NOT NULL AND json_type(j, '$.labProfit') <> 'NULL' THEN 'labProfit'
         WHEN json_type(j, '$.result') IS NOT NULL AND json_type(j, '$.result') <> 'NULL' THEN 'result'
         WHEN len(json_keys(j)) = 1 THEN 'single'
         ELSE 'one_numeric' END AS rule
  FROM bjt),
members AS (
  SELECT body, k, j -> ('$."' || k || '"') AS v FROM (SELECT body, j, unnest(json_keys(j)) AS k FROM pick
  WHERE rule IN ('single', 'one_numeric'))),
member_num AS (
  SELECT body, k,
    CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v AS DOUBLE)
         WHEN json_type(v) = 'BOOLEAN' THEN CASE WHEN CAST(v AS BOOLEAN) THEN 1.0 ELSE 0.0 END
         WHEN json_type(v) = 'VARCHAR'
              AND regexp_full_match(v ->> '$', '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
           THEN CAST(trim(v ->> '$') AS DOUBLE) END AS num
  FROM members),
keyed AS (
  SELECT body, rule, j -> ('$.' || rule) AS v FROM pick WHERE rule IN ('data', 'profit', 'labProfit', 'result')),
keyed_num AS (
  SELECT body, rule,
    CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v AS DOUBLE)
         WHEN json_type(v) = 'BOOLEAN' THEN CASE WHEN CAST(v AS BOOLEAN) THEN 1.0 ELSE 0.0 END
         WHEN json_type(v) = 'VARCHAR'
              AND regexp_full_match(v ->> '$', '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
           THEN CAST(trim(v ->> '$') AS DOUBLE) END AS num
  FROM keyed),
parsed0 AS (
  SELECT p.body,
    CASE WHEN p.rule = 'number' THEN CAST(p.j AS DOUBLE)
         WHEN p.rule IN ('data', 'profit', 'labProfit', 'result') THEN kn.num
         WHEN p.rule = 'single' THEN (SELECT max(num) FROM member_num m WHERE m.body = p.body)
         WHEN p.rule = 'one_numeric' AND (SELECT count(num) FROM member_num m WHERE m.body = p.body) = 1
           THEN (SELECT max(num) FROM member_num m WHERE m.body = p.body) END AS profit,
    p.rule
  FROM pick p LEFT JOIN keyed_num kn ON kn.body = p.body),
parsed AS (
  SELECT body, profit, CASE WHEN profit IS NULL THEN 'failure' ELSE rule END AS branch FROM parsed0),
outcomes AS (
  SELECT b.barcode,
    first_d.profit AS profit, first_d.profit IS NULL AS failed,
    CAST(COALESCE(first_d.attempt, b.last_attempt) AS INTEGER) AS attempts
  FROM (SELECT barcode, max(attempt) AS last_attempt FROM prw GROUP BY barcode) b
  LEFT JOIN (
    SELECT barcode, attempt, profit FROM (
      SELECT w.barcode, w.attempt, CASE WHEN w.status BETWEEN 200 AND 299 THEN pz.profit END AS profit,
             row_number() OVER (PARTITION BY w.barcode ORDER BY w.attempt) AS rn
      FROM prw w LEFT JOIN parsed pz ON pz.body = w.body WHERE w.decides) WHERE rn = 1) first_d
  ON first_d.barcode = b.barcode),
old_cache AS (
  SELECT x.barcode, CASE WHEN x.barcode <> '' THEN o.profit END AS profit,
         (x.barcode = '' OR o.failed IS NULL OR o.failed) AS failed
  FROM (SELECT DISTINCT barcode FROM sales_orders
        WHERE charge_method = 'partner' AND created_date < {start} AND barcode IS NOT NULL) x
  LEFT JOIN outcomes o ON o.barcode = x.barcode),
new_cache AS (
  SELECT * FROM old_cache
  UNION ALL
  SELECT x.barcode, CASE WHEN x.barcode <> '' THEN o.profit END,
         (x.barcode = '' OR o.failed IS NULL OR o.failed)
  FROM (SELECT DISTINCT barcode FROM porders WHERE barcode IS NOT NULL
        AND barcode NOT IN (SELECT barcode FROM old_cache)) x
  LEFT JOIN outcomes o ON o.barcode = x.barcode),
pprofit AS (
  SELECT p.*, CASE WHEN NOT COALESCE(c.failed, false) THEN c.profit END AS profit,
         COALESCE(c.failed, false) AS api_failed,
         COALESCE(p.customer_id IN (SELECT customer_id FROM sbx), false) AS is_sandbox
  FROM porders p LEFT JOIN new_cache c ON c.barcode = p.barcode),
pc1 AS (
  SELECT d.*,
    CASE WHEN sp.role_id IS NOT NULL THEN sp.total_percent ELSE g.total_percent END AS tp,
    CASE WHEN sp.role_id IS NOT NULL THEN sp.pct_others ELSE g.pct_others END AS po,
    CASE WHEN sp.role_id IS NOT NULL THEN sp.last_recipient ELSE g.last_recipient END AS lr,
    CAST(CAST(profit AS DECIMAL(24,6)) * 0.04 AS DECIMAL(22,8)) AS base
  FROM pprofit d
  LEFT JOIN rules sp ON sp.role_id = d.sales_role_id AND sp.customer_id = d.customer_id
  LEFT JOIN rules g ON g.role_id = d.sales_role_id AND g.customer_id IS NULL
  {skip_partner_known}),
pcomm AS (
  SELECT order_id, sample_id, customer_id, patient_id, created_date, customer_name, barcode, sales_user_id,
    sales_role_id, is_sandbox, api_failed,
    CASE WHEN is_sandbox THEN 0 WHEN profit >= 0 THEN CAST(profit AS DECIMAL(24,6)) WHEN profit < 0 THEN 0 END
      AS revenue_payment,
    CASE WHEN is_sandbox THEN 0 WHEN profit < 0 THEN CAST(profit AS DECIMAL(24,6)) WHEN profit >= 0 THEN 0 END
      AS revenue_refund,
    CASE WHEN is_sandbox THEN 0 ELSE base END AS commission_from_revenue,
    CASE WHEN is_sandbox THEN 0 WHEN profit IS NULL THEN NULL
         ELSE COALESCE(base * CAST(tp * 0.01 AS DECIMAL(10,4)), 0) END AS commission_paid_total,
    CASE WHEN is_sandbox THEN 0 WHEN profit IS NULL THEN NULL
         ELSE COALESCE(base * CAST(po * 0.01 AS DECIMAL(10,4)), 0) END AS commission_paid_to_senior,
    CASE WHEN is_sandbox THEN 0 WHEN profit IS NULL THEN NULL ELSE lr END AS senior_sales_id,
    CASE WHEN is_sandbox THEN 'sandbox customer - commission forced to $0' ELSE '' END AS comment
  FROM pc1),
proster AS (
  SELECT user_id AS new_sales_id, role_id AS sales_id, name AS sales_name FROM sstaff
  WHERE user_id IN (SELECT sales_user_id FROM porders UNION SELECT sales_user_id FROM dorders))
"""


def _summary(rows: str, roster: str) -> str:
    return f"""
, per_user AS (
  SELECT sales_user_id, SUM(CAST(revenue_payment + revenue_refund AS DECIMAL(24,6))) AS revenue,
         -SUM(commission_paid_total) AS given FROM {rows} GROUP BY sales_user_id),
inflow AS (
  SELECT senior_sales_id, SUM(commission_paid_to_senior) AS received FROM {rows}
  WHERE senior_sales_id IS NOT NULL GROUP BY senior_sales_id),
summ AS (
  SELECT ro.new_sales_id, ro.sales_id, COALESCE(se.senior_sales_id, 0) AS senior_sales_id, ro.sales_name,
         CAST(COALESCE(pu.revenue, 0) AS DECIMAL(30,6)) AS revenue,
         CAST(CAST(COALESCE(pu.revenue, 0) AS DECIMAL(30,6)) * 0.04 AS DECIMAL(38,12)) AS own,
         CAST(COALESCE(i.received, 0) AS DECIMAL(38,12)) AS received,
         CAST(COALESCE(pu.given, 0) AS DECIMAL(38,12)) AS given
  FROM {roster} ro LEFT JOIN per_user pu ON pu.sales_user_id = ro.new_sales_id
  LEFT JOIN inflow i ON i.senior_sales_id = ro.sales_id
  LEFT JOIN seniors se ON se.role_id = ro.sales_id)
SELECT new_sales_id, sales_id, senior_sales_id, sales_name,
       CAST(round_even(revenue, 2) AS DOUBLE) AS revenue,
       CAST(round_even(own, 2) AS DOUBLE) AS commission_from_self,
       CAST(round_even(received, 2) AS DOUBLE) AS commission_from_others,
       CAST(round_even(given, 2) AS DOUBLE) AS commission_to_others,
       CAST(round_even(own + received + given, 2) AS DOUBLE) AS commission_final
FROM summ"""


_C = _ctes()
_ALL = _ctes("TIMESTAMP '1900-01-01 00:00:00'", "TIMESTAMP '9999-01-01 00:00:00'")

PAYMENTS_USD_SQL = _C + """
SELECT apply_id, charge_id, order_id, currency, CAST(amount AS DOUBLE) AS amount, created_at,
       CAST(amount_usd AS DOUBLE) AS amount_usd,
       CAST(CASE WHEN amount_usd >= 0 THEN amount_usd WHEN amount_usd < 0 THEN 0 END AS DOUBLE) AS payment_part,
       CAST(CASE WHEN amount_usd < 0 THEN amount_usd WHEN amount_usd >= 0 THEN 0 END AS DOUBLE) AS refund_part
FROM pay_usd"""

ORDER_REVENUE_SQL = _C + """
SELECT order_id, CAST(rp AS DOUBLE) AS revenue_payment, CAST(rr AS DOUBLE) AS revenue_refund FROM rev"""

DIRECT_ORDERS_SQL = _C + "SELECT * FROM dorders"

PARTNER_ORDERS_SQL = _C + "SELECT * FROM porders"

SANDBOX_IDS_SQL = _C + "SELECT customer_id FROM sbx"

COMMISSION_ROSTERS_SQL = _C + """
SELECT 'direct' AS channel, * FROM droster UNION ALL SELECT 'partner' AS channel, * FROM proster"""

FIRST_ORDER_PER_SAMPLE_SQL = _C + "SELECT sample_id, order_id, sales_user_id, orders_in_sample FROM chosen"

ORDER_ITEM_CLASSES_SQL = _C + """
SELECT order_id, has_30001, has_30003, has_other_special, CAST(total_markup AS DOUBLE) AS total_markup FROM cls"""

CONSULTATION_FEES_SQL = _C + """
SELECT order_id, CAST(fee AS DOUBLE) AS consultation_fee, fee IS NOT NULL AS valid FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn FROM cf_rows) WHERE rn = 1"""

FEE_VALUE_VIOLATIONS_SQL = _C + "SELECT seq, order_id, value_text FROM cf_rows WHERE fee IS NULL"

CONCIERGE_FEE_BY_ORDER_SQL = _C + "SELECT order_id, CAST(concierge_fee AS DOUBLE) AS concierge_fee FROM cq"

DIRECT_ORDER_ADJUSTMENTS_SQL = _C + """
SELECT order_id, CAST(revenue_payment AS DOUBLE) AS revenue_payment, CAST(revenue_refund AS DOUBLE) AS revenue_refund,
       CAST(special_deduction AS DOUBLE) AS special_deduction, CAST(total_markup AS DOUBLE) AS total_markup,
       CAST(consultation_fee AS DOUBLE) AS consultation_fee, CAST(concierge_fee AS DOUBLE) AS concierge_fee, comment
FROM adj"""

COMPILED_SPLIT_RULES_SQL = _C + """
SELECT role_id, customer_id, CAST(total_percent AS DOUBLE) AS total_percent,
       CAST(pct_others AS DOUBLE) AS percent_to_others, last_recipient, first_recipient, n_rules AS rules
FROM rules"""

SENIOR_OF_ROLE_SQL = _C + "SELECT role_id, senior_sales_id FROM seniors"

_DCOMM_COLS = """order_id, sample_id, customer_id, patient_id, created_date, customer_name, sales_user_id,
       sales_role_id, is_sandbox, CAST(revenue_payment AS DOUBLE) AS revenue_payment,
       CAST(revenue_refund AS DOUBLE) AS revenue_refund,
       CAST(commission_from_revenue AS DOUBLE) AS commission_from_revenue,
       CAST(commission_paid_total AS DOUBLE) AS commission_paid_total,
       CAST(commission_paid_to_senior AS DOUBLE) AS commission_paid_to_senior, senior_sales_id,
       CAST(commission_from_revenue - commission_paid_total AS DOUBLE) AS commission_final, comment"""

DIRECT_ORDER_COMMISSIONS_SQL = _C + f"SELECT {_DCOMM_COLS} FROM dcomm"

DIRECT_COMMISSION_DETAILS_SQL = _C + """
SELECT sample_id, patient_id, customer_id, customer_name, strftime(created_date, '%m/%d/%Y') AS order_time,
       arg_min(sales_role_id, order_id) AS sales_id,
       CAST(SUM(revenue_payment) AS DOUBLE) AS revenue_payment, CAST(SUM(revenue_refund) AS DOUBLE) AS revenue_refund,
       CAST(SUM(commission_from_revenue) AS DOUBLE) AS commission_from_revenue,
       CAST(SUM(commission_from_revenue - commission_paid_total) AS DOUBLE) AS commission_final,
       arg_min(comment, order_id) AS comment
FROM dcomm WHERE sample_id IS NOT NULL AND patient_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5"""

DIRECT_COMMISSION_SUMMARY_SQL = _C + _summary("dcomm", "droster")

PARSE_PROFIT_BODIES_SQL = _C + "SELECT body, profit, branch FROM parsed"

LOOKUP_OUTCOMES_SQL = _C + "SELECT barcode, profit, failed, attempts FROM outcomes"

LOAD_PROFIT_CACHE_SQL = _C + "SELECT barcode, profit, failed FROM outcomes"

UNCACHED_BARCODES_SQL = _C + """
SELECT DISTINCT barcode FROM porders WHERE barcode IS NOT NULL AND barcode NOT IN (SELECT barcode FROM old_cache)"""

PROFIT_LOOKUP_REFRESH_SQL = _C + "SELECT barcode, profit, failed FROM new_cache"

LOOKUP_STATS_SQL = _C + """
SELECT (SELECT COUNT(*) FROM new_cache) AS cache_entries,
       (SELECT COUNT(*) FILTER (WHERE failed) FROM new_cache) AS cache_failed,
       (SELECT COUNT(*) FILTER (WHERE profit = 0) FROM new_cache) AS cache_zero,
       (SELECT COUNT(*) FILTER (WHERE profit <> 0) FROM new_cache) AS cache_nonzero,
       (SELECT COUNT(*) FILTER (WHERE barcode IS NULL OR api_failed) FROM pprofit) AS orders_unknown_revenue,
       (SELECT COUNT(*) FILTER (WHERE profit IS NOT NULL AND profit <> 0) FROM pprofit) AS orders_nonzero_revenue"""

PARTNER_ORDER_COMMISSIONS_SQL = _C + """
SELECT order_id, sample_id, customer_id, patient_id, created_date, customer_name, barcode, sales_user_id,
       sales_role_id, is_sandbox, api_failed,
       CAST(revenue_payment AS DOUBLE) AS revenue_payment, CAST(revenue_refund AS DOUBLE) AS revenue_refund,
       CAST(commission_from_revenue AS DOUBLE) AS commission_from_revenue,
       CAST(commission_paid_total AS DOUBLE) AS commission_paid_total,
       CAST(commission_paid_to_senior AS DOUBLE) AS commission_paid_to_senior, senior_sales_id,
       CAST(commission_from_revenue - commission_paid_total AS DOUBLE) AS commission_final, comment
FROM pcomm"""

PARTNER_COMMISSION_DETAILS_SQL = _C + """
SELECT sample_id, patient_id, customer_id, customer_name, strftime(created_date, '%m/%d/%Y') AS order_time,
       arg_min(sales_role_id, [order_id, sales_user_id]) AS sales_id,
       CASE WHEN bool_or(api_failed) THEN NULL ELSE CAST(SUM(COALESCE(revenue_payment, 0)) AS DOUBLE) END
         AS revenue_payment,
       CASE WHEN bool_or(api_failed) THEN NULL ELSE CAST(SUM(COALESCE(revenue_refund, 0)) AS DOUBLE) END
         AS revenue_refund,
       CASE WHEN bool_or(api_failed) THEN NULL ELSE CAST(SUM(COALESCE(commission_from_revenue, 0)) AS DOUBLE) END
         AS commission_from_revenue,
       CASE WHEN bool_or(api_failed) THEN NULL
            ELSE CAST(SUM(COALESCE(commission_from_revenue - commission_paid_total, 0)) AS DOUBLE) END
         AS commission_final,
       arg_min(comment, [order_id, sales_user_id]) AS comment, bool_or(api_failed) AS api_failed
FROM pcomm WHERE sample_id IS NOT NULL AND patient_id IS NOT NULL AND customer_id IS NOT NULL
  AND customer_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5"""

PARTNER_COMMISSION_SUMMARY_SQL = _C + """
, pcounted AS (SELECT * FROM pcomm WHERE NOT api_failed AND revenue_payment IS NOT NULL)""" + \
    _summary("pcounted", "proster")

MISSING_OWNER_SQL = _ALL + """
SELECT DISTINCT order_id, barcode, customer_id, created_date FROM porders WHERE sales_user_id IS NULL"""

_TAGGED = """
, tagged AS (
  SELECT 'direct' AS channel, order_id, sales_user_id FROM dorders
  UNION ALL SELECT 'partner', order_id, sales_user_id FROM porders)"""

PLACEHOLDER_OWNER_SQL = _ALL + _TAGGED + """
SELECT DISTINCT channel, order_id, sales_user_id FROM tagged WHERE sales_user_id < 0"""

UNRESOLVED_ROLE_SQL = _ALL + _TAGGED + """
SELECT DISTINCT channel, order_id, sales_user_id FROM tagged
WHERE sales_user_id >= 0 AND sales_user_id NOT IN (SELECT user_id FROM sstaff)"""

MISSING_CUSTOMER_SQL = _ALL + """
SELECT DISTINCT 'direct' AS channel, order_id, sales_user_id FROM chosen WHERE customer_id IS NULL
UNION
SELECT DISTINCT 'partner', order_id, sales_user_id FROM porders
WHERE customer_id IS NULL AND barcode IN (SELECT barcode FROM outcomes WHERE NOT failed)"""

EMPTY_INPUTS_SQL = _C + """
SELECT input, rows, rows = 0 AS empty FROM (
  SELECT 'payments' AS input, (SELECT COUNT(*) FROM pay_usd) AS rows
  UNION ALL SELECT 'order_ids', (SELECT COUNT(DISTINCT order_id) FROM pay_usd)
  UNION ALL SELECT 'partner_orders', (SELECT COUNT(*) FROM porders))"""

OFFENDER_SAMPLE_SQL = _ALL + _TAGGED + """
, problems AS (
  SELECT 'missing_owner' AS problem, 'partner' AS channel, order_id, sales_user_id FROM porders
  WHERE sales_user_id IS NULL
  UNION ALL SELECT 'placeholder_owner', channel, order_id, sales_user_id FROM tagged WHERE sales_user_id < 0
  UNION ALL SELECT 'unresolved_role', channel, order_id, sales_user_id FROM tagged
  WHERE sales_user_id >= 0 AND sales_user_id NOT IN (SELECT user_id FROM sstaff)),
totals AS (SELECT problem, COUNT(*) AS total FROM problems GROUP BY problem),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY problem ORDER BY channel NULLS FIRST, order_id NULLS FIRST,
                                            sales_user_id NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM problems))
SELECT r.problem, r.channel, r.order_id, r.sales_user_id, t.total FROM ranked r JOIN totals t USING (problem)
WHERE r.rn <= 50"""

_LIVE_ALL = """
, live_all AS (SELECT DISTINCT apply_id, charge_id, amount, created_at FROM payments WHERE deleted_at IS NULL)"""

ORPHAN_PAYMENTS_SQL = _C + _LIVE_ALL + """
SELECT p.apply_id, p.charge_id, CAST(p.amount AS DOUBLE) AS amount, p.created_at,
       CASE WHEN p.charge_id IS NULL THEN 'no_charge' WHEN c.charge_id IS NULL THEN 'unknown_charge'
            ELSE 'no_order' END AS reason
FROM live_all p LEFT JOIN charges c ON c.charge_id = p.charge_id
WHERE p.charge_id IS NULL OR c.charge_id IS NULL OR c.order_id IS NULL"""

UNKNOWN_CURRENCY_PAYMENTS_SQL = _C + _LIVE_ALL + """
SELECT c.currency, COUNT(*) AS payments, CAST(SUM(p.amount) AS DOUBLE) AS amount_total
FROM live_all p JOIN charges c ON c.charge_id = p.charge_id
WHERE lower(c.currency) IS NULL OR lower(c.currency) NOT IN (SELECT currency FROM fx)
GROUP BY c.currency"""

DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT apply_id, COUNT(*) AS copies FROM payments GROUP BY apply_id HAVING COUNT(*) > 1"""

MULTI_OWNER_ORDERS_SQL = _C + """
SELECT o.order_id, o.charge_method, COUNT(*) AS owner_rows, COUNT(DISTINCT w.sales_user_id) AS distinct_users
FROM sales_orders o JOIN powner w ON w.oid = o.order_id
GROUP BY o.order_id, o.charge_method HAVING COUNT(*) >= 2"""

SHARED_ROLE_IDS_SQL = _C + """
SELECT role_id, COUNT(*) AS users, list_sort(list(user_id)) AS user_ids FROM sstaff
GROUP BY role_id HAVING COUNT(*) >= 2"""

VANISHED_SHARES_SQL = _C + """
, parts AS (
  SELECT senior_sales_id AS recipient_role, commission_paid_to_senior AS amount FROM dcomm
  UNION ALL SELECT 0, commission_paid_total - commission_paid_to_senior FROM dcomm)
SELECT recipient_role, CAST(SUM(amount) AS DOUBLE) AS amount, COUNT(*) FILTER (WHERE amount <> 0) AS orders
FROM parts
WHERE recipient_role IS NOT NULL
  AND (recipient_role = 0 OR recipient_role NOT IN (SELECT sales_id FROM droster))
GROUP BY recipient_role
HAVING SUM(amount) <> 0 OR COUNT(*) FILTER (WHERE amount <> 0) > 0"""

RULE_COVERAGE_SQL = _C + """
SELECT sales_user_id, rule_kind, COUNT(*) AS orders, CAST(SUM(commission_from_revenue) AS DOUBLE) AS base,
       CAST(SUM(commission_paid_total) AS DOUBLE) AS given
FROM dcomm WHERE NOT is_sandbox GROUP BY 1, 2"""

REP_CUSTOMER_REVENUE_SQL = _C + """
SELECT sales_user_id, customer_id, COUNT(*) AS orders,
       CAST(SUM(revenue_payment + revenue_refund) AS DOUBLE) AS net_revenue,
       CAST(SUM(commission_from_revenue - commission_paid_total) AS DOUBLE) AS commission_final
FROM dcomm WHERE customer_id IS NOT NULL GROUP BY 1, 2"""

UNPAID_ORDERS_SQL = _C + _LIVE_ALL + """
SELECT o.order_id, o.customer_id, o.charge_method, o.created_date FROM sales_orders o
WHERE o.created_date >= TIMESTAMP '2026-02-01' AND o.created_date < TIMESTAMP '2026-03-01'
  AND o.order_id NOT IN (
    SELECT c.order_id FROM live_all p JOIN charges c ON c.charge_id = p.charge_id WHERE c.order_id IS NOT NULL)"""

REFUND_RATE_BY_CUSTOMER_SQL = _C + _LIVE_ALL + """
, u AS (
  SELECT o.customer_id, p.amount * f.rate AS usd FROM live_all p JOIN charges c ON c.charge_id = p.charge_id
  JOIN sales_orders o ON o.order_id = c.order_id LEFT JOIN fx f ON f.currency = lower(c.currency)
  WHERE o.customer_id IS NOT NULL),
s AS (
  SELECT customer_id, SUM(COALESCE(CASE WHEN usd >= 0 THEN usd END, 0)) AS paid,
         -SUM(COALESCE(CASE WHEN usd < 0 THEN usd END, 0)) AS refunded FROM u GROUP BY customer_id)
SELECT customer_id, CAST(paid AS DOUBLE) AS paid_usd, CAST(refunded AS DOUBLE) AS refunded_usd,
       CASE WHEN paid <> 0 THEN CAST(refunded AS DOUBLE) / CAST(paid AS DOUBLE) END AS refund_rate FROM s"""

PARTNER_PROFIT_BY_CUSTOMER_SQL = _C + """
, one AS (SELECT DISTINCT order_id, customer_id, barcode, profit, api_failed FROM pprofit)
SELECT customer_id, COUNT(*) AS orders, SUM(profit) AS profit_total,
       COUNT(*) FILTER (WHERE api_failed) AS failed, COUNT(*) FILTER (WHERE barcode IS NULL) AS no_barcode
FROM one GROUP BY customer_id"""

_EDGES = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT role_id AS src, to_sales AS dst FROM split_rules WHERE customer_id IS NULL AND to_sales <> 0),
walk(role_id, reaches, hops) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.role_id, e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.reaches
  WHERE w.hops < (SELECT COUNT(*) FROM edges)),
best AS (SELECT role_id, reaches, CAST(MIN(hops) AS INTEGER) AS hops FROM walk GROUP BY 1, 2)"""

SPLIT_RULE_REACHABILITY_SQL = _EDGES + "\nSELECT role_id, reaches, hops FROM best"

SPLIT_RULE_CYCLES_SQL = _EDGES + "\nSELECT role_id, hops AS cycle_length FROM best WHERE role_id = reaches"

LATE_REFUNDS_SQL = _C + _LIVE_ALL + """
SELECT c.order_id, CAST(date_trunc('month', o.created_date) AS DATE) AS order_month, COUNT(*) AS refunds,
       CAST(SUM(COALESCE(p.amount * f.rate, 0)) AS DOUBLE) AS refund_usd, MAX(p.created_at) AS last_refund_at
FROM live_all p JOIN charges c ON c.charge_id = p.charge_id JOIN sales_orders o ON o.order_id = c.order_id
LEFT JOIN fx f ON f.currency = lower(c.currency)
WHERE p.amount < 0 AND date_trunc('month', o.created_date) < date_trunc('month', p.created_at)
GROUP BY 1, 2"""

CUSTOMER_REVENUE_TOP_SQL = _C + """
, per AS (
  SELECT o.customer_id, SUM(r.rp + r.rr) AS net, COUNT(*) AS orders FROM sales_orders o
  JOIN rev r ON r.order_id = o.order_id
  WHERE o.charge_method IS NOT NULL AND o.charge_method <> 'partner' AND o.customer_id IS NOT NULL
  GROUP BY o.customer_id)
SELECT CAST(row_number() OVER (ORDER BY net DESC, per.customer_id) AS INTEGER) AS rank, per.customer_id,
       COALESCE(n.customer_name, 'Direct Order') AS customer_name, CAST(net AS DOUBLE) AS net_revenue_usd, orders
FROM per LEFT JOIN names n ON n.customer_id = per.customer_id
ORDER BY net DESC, per.customer_id LIMIT 20"""

CURRENCY_MIX_BY_MONTH_SQL = _C + _LIVE_ALL + """
SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS month, lower(c.currency) AS currency,
       COUNT(*) AS payments, CAST(SUM(p.amount) AS DOUBLE) AS amount_total,
       CAST(SUM(p.amount * f.rate) AS DOUBLE) AS usd_total
FROM live_all p JOIN charges c ON c.charge_id = p.charge_id LEFT JOIN fx f ON f.currency = lower(c.currency)
GROUP BY 1, 2"""

SENIOR_INFLOW_RANKING_SQL = _C + """
, rows AS (
  SELECT 'direct' AS channel, senior_sales_id, commission_paid_to_senior FROM dcomm
  UNION ALL SELECT 'partner', senior_sales_id, commission_paid_to_senior FROM pcomm WHERE revenue_payment IS NOT NULL),
g AS (
  SELECT channel, senior_sales_id, SUM(commission_paid_to_senior) AS amount, COUNT(*) AS orders FROM rows
  WHERE senior_sales_id IS NOT NULL AND senior_sales_id <> 0 GROUP BY 1, 2)
SELECT channel, senior_sales_id, CAST(amount AS DOUBLE) AS amount, orders,
       CAST(row_number() OVER (PARTITION BY channel ORDER BY amount DESC, senior_sales_id) AS INTEGER) AS rank
FROM g"""

SHARE_FLOWS_SQL = _C + """
, flows AS (
  SELECT 'direct' AS channel, sales_role_id AS from_role, senior_sales_id AS to_role,
         commission_paid_to_senior AS amount FROM dcomm
  UNION ALL SELECT 'direct', sales_role_id, 0, commission_paid_total - commission_paid_to_senior FROM dcomm
  UNION ALL SELECT 'partner', sales_role_id, senior_sales_id, commission_paid_to_senior FROM pcomm
  WHERE revenue_payment IS NOT NULL
  UNION ALL SELECT 'partner', sales_role_id, 0, commission_paid_total - commission_paid_to_senior FROM pcomm
  WHERE revenue_payment IS NOT NULL)
SELECT channel, from_role, to_role, CAST(SUM(amount) AS DOUBLE) AS amount, COUNT(*) AS orders FROM flows
WHERE to_role IS NOT NULL AND amount <> 0 GROUP BY 1, 2, 3"""

CLAWBACK_ORDERS_SQL = _C + """
SELECT sales_user_id, COUNT(*) AS clawback_orders, CAST(SUM(commission_from_revenue) AS DOUBLE) AS clawback_base,
       CAST(SUM(commission_from_revenue - commission_paid_total) AS DOUBLE) AS clawback_final
FROM dcomm WHERE commission_from_revenue < 0 GROUP BY 1"""

REDRAW_SAMPLES_SQL = _C + """
, multi AS (SELECT sample_id, orders_in_sample AS orders, order_id AS kept_order_id FROM chosen
            WHERE orders_in_sample > 1),
others AS (SELECT DISTINCT d.sample_id, d.order_id FROM dorders d JOIN multi m ON m.sample_id = d.sample_id
           WHERE d.order_id <> m.kept_order_id)
SELECT m.sample_id, m.orders, m.kept_order_id,
       CAST(COALESCE((SELECT SUM(r.rp + r.rr) FROM others x JOIN rev r ON r.order_id = x.order_id
                      WHERE x.sample_id = m.sample_id), 0) AS DOUBLE) AS dropped_revenue
FROM multi m"""

PARTNER_BARCODE_REUSE_SQL = """
SELECT barcode, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers,
       MIN(created_date) AS first_created, MAX(created_date) AS last_created
FROM sales_orders WHERE charge_method = 'partner' AND barcode IS NOT NULL AND barcode <> ''
GROUP BY barcode HAVING COUNT(*) > 1"""

SANDBOX_REVENUE_FORGONE_SQL = _C + """
SELECT d.customer_id, COUNT(*) AS orders, CAST(SUM(a.revenue_payment + a.revenue_refund) AS DOUBLE) AS revenue_forgone
FROM dcomm d JOIN adj a ON a.order_id = d.order_id WHERE d.is_sandbox GROUP BY 1"""

PAYMENT_LAG_BY_METHOD_SQL = _C + _LIVE_ALL + """
, firsts AS (
  SELECT c.order_id, MIN(p.created_at) AS first_paid FROM live_all p JOIN charges c ON c.charge_id = p.charge_id
  WHERE p.amount > 0 AND c.order_id IS NOT NULL GROUP BY 1),
lags AS (
  SELECT o.charge_method, (epoch_us(f.first_paid) - epoch_us(o.created_date)) / 86400000000.0 AS lag
  FROM firsts f JOIN sales_orders o ON o.order_id = f.order_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY charge_method ORDER BY lag) AS rn,
         COUNT(*) OVER (PARTITION BY charge_method) AS n FROM lags)
SELECT charge_method, COUNT(*) AS orders, AVG(lag) AS mean_lag_days,
       MAX(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN lag END) AS median_lag_days, MAX(lag) AS max_lag_days
FROM ranked GROUP BY charge_method"""

# Exact distinct patients per rep: the estimate must lie within 5% of this.
EXACT_DISTINCT_PATIENTS_BY_REP = _C + """
SELECT sales_user_id, CAST(COUNT(DISTINCT patient_id) AS DOUBLE) AS patients_exact FROM dorders GROUP BY 1"""

# Rows written by the monthly run: one per report, the report's row count.
MONTHLY_COMMISSION_RUN_SQL = _C + """
SELECT 'direct_commission_details' AS report, DATE '2026-02-01' AS period_start,
  (SELECT COUNT(*) FROM (SELECT DISTINCT sample_id, patient_id, customer_id, customer_name,
     strftime(created_date, '%m/%d/%Y') FROM dcomm
     WHERE sample_id IS NOT NULL AND patient_id IS NOT NULL AND customer_id IS NOT NULL)) AS rows
UNION ALL SELECT 'direct_commission_summary', DATE '2026-02-01', (SELECT COUNT(*) FROM droster)
UNION ALL SELECT 'partner_commission_details', DATE '2026-02-01',
  (SELECT COUNT(*) FROM (SELECT DISTINCT sample_id, patient_id, customer_id, customer_name,
     strftime(created_date, '%m/%d/%Y') FROM pcomm
     WHERE sample_id IS NOT NULL AND patient_id IS NOT NULL AND customer_id IS NOT NULL
       AND customer_name IS NOT NULL))
UNION ALL SELECT 'partner_commission_summary', DATE '2026-02-01', (SELECT COUNT(*) FROM proster)"""

STREAM_PAYMENT_DEDUP_SQL = """
SELECT DISTINCT apply_id, charge_id, CAST(amount AS DOUBLE) AS amount, created_at, deleted_at FROM payments"""

STREAM_ORDER_REVENUE_SQL = _ALL + """
SELECT order_id, CAST(rp AS DOUBLE) AS revenue_payment, CAST(rr AS DOUBLE) AS revenue_refund,
       (SELECT COUNT(*) FROM pay_usd u WHERE u.order_id = rev.order_id) AS payments
FROM rev"""

STREAM_DAILY_REP_REVENUE_SQL = _ALL + """
, owned AS (
  SELECT o.order_id, w.sales_user_id FROM sales_orders o
  JOIN order_owner w ON w.billing_order_id = CAST(o.order_id AS VARCHAR)
  WHERE o.charge_method IS NOT NULL AND o.charge_method <> 'partner' AND w.sales_user_id IS NOT NULL)
SELECT CAST(u.created_at AS DATE) AS day, ow.sales_user_id, CAST(SUM(COALESCE(u.amount_usd, 0)) AS DOUBLE) AS net_usd,
       COUNT(*) AS payments
FROM pay_usd u JOIN owned ow ON ow.order_id = u.order_id GROUP BY 1, 2"""

STREAM_LOOKUP_OUTCOMES_SQL = _C + "SELECT barcode, profit, failed, attempts FROM outcomes"

def _month_summary(year: int, month: int) -> str:
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    start, end = f"TIMESTAMP '{year}-{month:02d}-01 00:00:00'", f"TIMESTAMP '{ny}-{nm:02d}-01 00:00:00'"
    return (f"SELECT DATE '{year}-{month:02d}-01' AS month, * FROM ("
            + _ctes(start, end, lenient=True) + _summary("dcomm", "droster") + ")")


_MONTHS = [(2025, m) for m in range(9, 13)] + [(2026, m) for m in range(1, 9)]

REP_COMMISSION_BY_MONTH_SQL = "\nUNION ALL\n".join(_month_summary(y, m) for y, m in _MONTHS)

def _partner_month_summary(year: int, month: int) -> str:
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    start, end = f"TIMESTAMP '{year}-{month:02d}-01 00:00:00'", f"TIMESTAMP '{ny}-{nm:02d}-01 00:00:00'"
    body = (_ctes(start, end, lenient=True, lenient_partner=True)
            + """
, pcounted AS (SELECT * FROM pcomm WHERE NOT api_failed AND revenue_payment IS NOT NULL)"""
            + _summary("pcounted", "proster"))
    return f"SELECT DATE '{year}-{month:02d}-01' AS month, * FROM ({body})"


PARTNER_COMMISSION_BY_MONTH_SQL = "\nUNION ALL\n".join(_partner_month_summary(y, m) for y, m in _MONTHS)

REP_MONTH_OVER_MONTH_SQL = f"""
WITH bm AS ({REP_COMMISSION_BY_MONTH_SQL})
SELECT a.month, a.new_sales_id, a.commission_final, b.commission_final AS previous_final,
       a.commission_final - b.commission_final AS change
FROM bm a LEFT JOIN bm b ON b.new_sales_id = a.new_sales_id AND b.month = a.month - INTERVAL 1 MONTH"""

COMMISSION_RESTATEMENT_SQL = f"""
SELECT COALESCE(t.new_sales_id, n.new_sales_id) AS new_sales_id,
       COALESCE(t.commission_final, 0) AS final_then, COALESCE(n.commission_final, 0) AS final_now,
       COALESCE(n.commission_final, 0) - COALESCE(t.commission_final, 0) AS delta
FROM ({_ctes(live="deleted_at IS NULL OR deleted_at >= TIMESTAMP '2026-03-05 00:00:00'")
       + _summary("dcomm", "droster")}) t
FULL OUTER JOIN ({_C + _summary("dcomm", "droster")}) n ON n.new_sales_id = t.new_sales_id"""

BILLING_EXTRACT_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in (
        "payments", "charges", "sales_orders", "order_owner", "order_items", "order_attrs", "concierge_fees",
        "customers", "staff", "split_rules", "sandbox_customers", "profit_responses"))

REVENUE_RUNOFF_SQL = _C + _LIVE_ALL + """
, parts AS (
  SELECT o.order_id, date_trunc('month', o.created_date) AS om, date_trunc('month', p.created_at) AS pm, COALESCE(p.amount * f.rate, 0) AS usd
  FROM live_all p JOIN charges c ON c.charge_id = p.charge_id JOIN sales_orders o ON o.order_id = c.order_id
  LEFT JOIN fx f ON f.currency = lower(c.currency) WHERE o.charge_method <> 'partner')
SELECT CAST(om AS DATE) AS order_month, CAST(date_diff('month', om, pm) AS INTEGER) AS months_later,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(GREATEST(usd, 0)) AS DOUBLE) AS payment_usd,
       CAST(SUM(LEAST(usd, 0)) AS DOUBLE) AS refund_usd,
       CAST(SUM(SUM(usd)) OVER (PARTITION BY om ORDER BY date_diff('month', om, pm)) AS DOUBLE) AS cumulative_usd
FROM parts GROUP BY om, pm"""

_KNOWN_THEN = _C.replace("profit_responses", "(SELECT * FROM profit_responses WHERE received_at < TIMESTAMP '2026-03-01 00:00:00')")

LATE_PARTNER_PROFITS_SQL = _C + f"""
SELECT p.order_id, p.sales_user_id, p.barcode, o.profit, CAST(SUM(p.commission_from_revenue) AS DOUBLE) AS commission_from_revenue,
       CAST(SUM(p.commission_from_revenue - p.commission_paid_total) AS DOUBLE) AS commission_final
FROM pcomm p JOIN outcomes o ON o.barcode = p.barcode
WHERE p.barcode <> '' AND NOT o.failed
  AND p.barcode NOT IN (SELECT barcode FROM ({_KNOWN_THEN} SELECT barcode FROM outcomes WHERE NOT failed) known)
GROUP BY 1, 2, 3, 4"""

ORACLE_SQL: dict[str, str] = {
    name[:-4].lower(): text for name, text in dict(globals()).items()
    if name.endswith("_SQL") and not name.startswith("_") and isinstance(text, str)
}
