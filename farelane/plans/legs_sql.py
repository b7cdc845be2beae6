"""Expected-result SQL (DuckDB dialect) for the jobs in ``farelane.plans.legs``.

Each constant states what one job returns over a view ``trip_legs`` (and
``customer_profiles`` where named), written independently of the Spark plan:
running modes come from a brute-force self-join rather than the incremental
window recipe.  Tests run both and compare the rows.
"""

from __future__ import annotations


def _days(a: str, b: str) -> str:
    """Whole days from ``a`` to ``b``: floor of elapsed microseconds / one day."""
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


HISTORY_ORDER_SQL = (
    "ts NULLS FIRST, leg NULLS FIRST, purchase_id NULLS FIRST, leg_value NULLS FIRST, "
    "ticket_price NULLS FIRST, amount NULLS FIRST, tickets NULLS FIRST, origin NULLS FIRST, "
    "destination NULLS FIRST, carrier NULLS FIRST"
)

LEGS_CTE = """
L AS (
  SELECT nk_ota_localizer_id AS purchase_id, fk_contact AS customer,
         place_origin_departure AS origin, place_destination_departure AS destination,
         fk_departure_ota_bus_company AS carrier, gmv_success AS amount,
         total_tickets_quantity_success AS tickets, purchase_datetime AS ts,
         valor_passagem AS ticket_price, valor_trecho AS leg_value, leg
  FROM trip_legs
)"""

HISTORY_CTE = f"""{LEGS_CTE},
H0 AS (
  SELECT *, row_number() OVER (PARTITION BY customer ORDER BY {HISTORY_ORDER_SQL}) AS seq,
         origin || ' - ' || destination AS route,
         CASE WHEN leg_value IS NULL OR isnan(leg_value) THEN 0.0 ELSE leg_value END AS lv,
         CAST(month(ts) AS INTEGER) AS month, CAST(isodow(ts) - 1 AS INTEGER) AS weekday
  FROM L
),
H1 AS (
  SELECT *,
         lag(ts) OVER w AS prev_ts, lead(ts) OVER w AS next_ts,
         lag(route) OVER w AS prev_route, lead(route) OVER w AS next_route,
         min(ts) OVER (PARTITION BY customer) AS first_ts,
         sum(lv) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps,
         avg(lv) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
         CASE WHEN row_number() OVER (PARTITION BY customer, destination ORDER BY seq) = 1 THEN 1 ELSE 0 END AS fd,
         CASE WHEN row_number() OVER (PARTITION BY customer, carrier ORDER BY seq) = 1 THEN 1 ELSE 0 END AS fc,
         CASE WHEN row_number() OVER (PARTITION BY customer, month ORDER BY seq) = 1 THEN 1 ELSE 0 END AS fm,
         CASE WHEN row_number() OVER (PARTITION BY customer, weekday ORDER BY seq) = 1 THEN 1 ELSE 0 END AS fw
  FROM H0 WINDOW w AS (PARTITION BY customer ORDER BY seq)
),
H2 AS (SELECT *, {_days('prev_ts', 'ts')} AS gap FROM H1),
H3 AS (
  SELECT *,
         avg(gap) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmg,
         sum(fd) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nd,
         sum(fc) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nc,
         sum(fm) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nm,
         sum(fw) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nw
  FROM H2 WINDOW w AS (PARTITION BY customer ORDER BY seq)
),
MR AS (
  SELECT r.customer, r.seq, e.route AS v, count(*) AS n, min(e.seq) AS f
  FROM H0 r JOIN H0 e ON e.customer = r.customer AND e.seq < r.seq
  GROUP BY r.customer, r.seq, e.route
),
MR1 AS (SELECT customer, seq, arg_max(v, n * 1000000000 - f) AS mode_route FROM MR GROUP BY customer, seq),
MC AS (
  SELECT r.customer, r.seq, e.carrier AS v, count(*) AS n, min(e.seq) AS f
  FROM H0 r JOIN H0 e ON e.customer = r.customer AND e.seq < r.seq AND e.carrier <> ''
  GROUP BY r.customer, r.seq, e.carrier
),
MC1 AS (SELECT customer, seq, arg_max(v, n * 1000000000 - f) AS mode_carrier FROM MC GROUP BY customer, seq),
H AS (
  SELECT h.purchase_id, h.leg, h.customer, h.ts, h.route,
         CAST(coalesce(h.gap, 0) AS BIGINT) AS recency,
         CAST(h.seq AS BIGINT) AS seq,
         coalesce(h.ps, 0.0) AS prior_spend,
         coalesce(h.pm, h.lv) AS prior_mean_ticket,
         CAST(h.nd AS BIGINT) AS n_destinations, CAST(h.nc AS BIGINT) AS n_carriers,
         CAST(h.nm AS BIGINT) AS n_months, CAST(h.nw AS BIGINT) AS n_weekdays,
         h.month, h.weekday,
         coalesce(h.pmg, 0.0) AS prior_mean_gap,
         {_days('h.first_ts', 'h.ts')} AS tenure,
         coalesce(mr.mode_route, h.route) AS mode_route,
         coalesce(mc.mode_carrier, h.carrier) AS mode_carrier,
         coalesce(h.prev_route, h.route) AS previous_route,
         h.next_route,
         {_days('h.ts', 'h.next_ts')} AS days_to_next,
         h.gap
  FROM H3 h
  LEFT JOIN MR1 mr ON mr.customer = h.customer AND mr.seq = h.seq
  LEFT JOIN MC1 mc ON mc.customer = h.customer AND mc.seq = h.seq
),
LAB AS (SELECT * FROM H WHERE next_route IS NOT NULL),
TOPR AS (
  SELECT next_route AS route, count(*) AS n FROM LAB GROUP BY next_route
  ORDER BY n DESC, route ASC LIMIT 20
),
KEPT AS (SELECT * FROM LAB WHERE next_route IN (SELECT route FROM TOPR))"""

KEY_SQL = "purchase_id, leg, customer, ts"

HISTORY_FEATURES_SQL = f"""WITH {HISTORY_CTE}
SELECT purchase_id, leg, customer, ts, route, recency, seq, prior_spend, prior_mean_ticket,
       n_destinations, n_carriers, n_months, n_weekdays, month, weekday, prior_mean_gap, tenure,
       mode_route, mode_carrier, previous_route, next_route, days_to_next
FROM H"""

NEXT_ROUTE_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, route, next_route FROM H"
DAYS_TO_NEXT_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, days_to_next FROM H"
PURCHASE_INDEX_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, seq FROM H"
PRIOR_SPEND_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, prior_spend FROM H"
PRIOR_MEAN_TICKET_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, prior_mean_ticket FROM H"
DAYS_SINCE_PREVIOUS_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, gap FROM H"
PRIOR_MEAN_GAP_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, prior_mean_gap FROM H"
TENURE_DAYS_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, tenure FROM H"
PRIOR_MODE_ROUTE_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, mode_route FROM H"
PRIOR_MODE_CARRIER_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, mode_carrier FROM H"
PREVIOUS_ROUTE_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, previous_route FROM H"
RUNNING_DISTINCT_SQL = (
    f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, n_destinations, n_carriers, n_months, n_weekdays FROM H"
)
LABELLED_ROWS_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, next_route, days_to_next FROM LAB"
KEEP_TOP_ROUTES_SQL = f"WITH {HISTORY_CTE} SELECT {KEY_SQL}, next_route, days_to_next FROM KEPT"
TOP_ROUTES_SQL = f"""WITH {HISTORY_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, route ASC) AS INTEGER) AS rank, route, n FROM TOPR"""

CUSTOMER_SNAPSHOT_SQL = f"""WITH {HISTORY_CTE}
SELECT customer, purchase_id, leg, ts, recency, seq, prior_spend, prior_mean_ticket, n_destinations,
       n_carriers, n_months, n_weekdays, month, weekday, prior_mean_gap, tenure, mode_route,
       mode_carrier, previous_route
FROM H WHERE next_route IS NULL AND seq >= 2"""

ROUTE_KEY_SQL = f"""WITH {LEGS_CTE}
SELECT purchase_id, leg, customer, origin || ' - ' || destination AS route FROM L"""

COERCE_COLUMNS_SQL = f"""WITH {LEGS_CTE}
SELECT purchase_id, leg, customer,
       CASE WHEN leg_value IS NULL OR isnan(leg_value) THEN 0.0 ELSE leg_value END AS leg_value,
       destination, carrier
FROM L"""

CALENDAR_FEATURES_SQL = f"""WITH {LEGS_CTE}
SELECT {KEY_SQL}, CAST(month(ts) AS INTEGER) AS month, CAST(isodow(ts) - 1 AS INTEGER) AS weekday FROM L"""

_CUSTOMER_STATS_CTE = f"""{LEGS_CTE},
A AS (SELECT max(ts) AS anchor FROM L),
S AS (
  SELECT customer, max(ts) AS last_ts, count(*) AS frequency,
         coalesce(sum(CASE WHEN isnan(leg_value) THEN NULL ELSE leg_value END), 0.0) AS monetary,
         avg(CASE WHEN isnan(leg_value) THEN NULL ELSE leg_value END) AS mean_ticket,
         stddev_samp(CASE WHEN isnan(leg_value) THEN NULL ELSE leg_value END) AS std_ticket,
         count(DISTINCT destination) AS n_destinations, count(DISTINCT carrier) AS n_carriers,
         count(DISTINCT month(ts)) AS n_months, count(DISTINCT isodow(ts)) AS n_weekdays
  FROM L GROUP BY customer
),
G0 AS (SELECT customer, lead(ts) OVER (PARTITION BY customer ORDER BY ts) AS nts, ts FROM L),
G AS (
  SELECT customer, avg({_days('ts', 'nts')}) AS mean_gap, min({_days('ts', 'nts')}) AS min_gap
  FROM G0 GROUP BY customer
),
F AS (
  SELECT S.customer, {_days('S.last_ts', 'A.anchor')} AS recency, CAST(S.frequency AS BIGINT) AS frequency,
         S.monetary, S.mean_ticket, S.std_ticket, G.mean_gap, CAST(G.min_gap AS BIGINT) AS min_gap,
         CAST(S.n_destinations AS BIGINT) AS n_destinations, CAST(S.n_carriers AS BIGINT) AS n_carriers,
         CAST(S.n_months AS BIGINT) AS n_months, CAST(S.n_weekdays AS BIGINT) AS n_weekdays
  FROM S CROSS JOIN A LEFT JOIN G ON G.customer = S.customer
)"""

CUSTOMER_RFM_SQL = f"WITH {_CUSTOMER_STATS_CTE} SELECT customer, recency, frequency, monetary FROM F"
CUSTOMER_TICKET_STATS_SQL = f"WITH {_CUSTOMER_STATS_CTE} SELECT customer, mean_ticket, std_ticket FROM F"
CUSTOMER_DIVERSITY_SQL = (
    f"WITH {_CUSTOMER_STATS_CTE} SELECT customer, n_destinations, n_carriers, n_months, n_weekdays FROM F"
)
MEAN_PURCHASE_GAP_SQL = f"WITH {_CUSTOMER_STATS_CTE} SELECT customer, mean_gap FROM F"
MIN_PURCHASE_GAP_SQL = f"WITH {_CUSTOMER_STATS_CTE} SELECT customer, min_gap FROM F"
LEGS_CUSTOMER_FEATURES_SQL = f"""WITH {_CUSTOMER_STATS_CTE}
SELECT customer, recency, frequency, monetary, mean_ticket, std_ticket, mean_gap, n_destinations,
       n_carriers, n_months, n_weekdays
FROM F"""
REPURCHASE_RULES_SQL = f"""WITH {_CUSTOMER_STATS_CTE}
SELECT customer, recency, frequency, monetary,
       CAST(recency <= 3 OR frequency >= 2 AS INTEGER) AS buy_7d,
       CAST(recency <= 15 OR frequency >= 2 AS INTEGER) AS buy_30d,
       min_gap
FROM F"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, customer ASC) AS INTEGER) AS rank, customer, n
FROM (SELECT fk_contact AS customer, count(*) AS n FROM trip_legs GROUP BY fk_contact
      ORDER BY n DESC, customer ASC LIMIT 10)"""

ORDER_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY fk_contact NULLS FIRST, purchase_datetime NULLS FIRST, leg NULLS FIRST,
         nk_ota_localizer_id NULLS FIRST, valor_trecho NULLS FIRST, valor_passagem NULLS FIRST,
         gmv_success NULLS FIRST, total_tickets_quantity_success NULLS FIRST,
         place_origin_departure NULLS FIRST, place_destination_departure NULLS FIRST,
         fk_departure_ota_bus_company NULLS FIRST) AS pos,
       nk_ota_localizer_id, fk_contact, place_origin_departure, place_destination_departure,
       fk_departure_ota_bus_company, gmv_success, total_tickets_quantity_success, purchase_datetime,
       valor_passagem, valor_trecho, leg
FROM trip_legs"""

CAP_ROWS_SQL = """
SELECT nk_ota_localizer_id, fk_contact, place_origin_departure, place_destination_departure,
       fk_departure_ota_bus_company, gmv_success, total_tickets_quantity_success, purchase_datetime,
       valor_passagem, valor_trecho, leg
FROM trip_legs
QUALIFY (SELECT count(*) FROM trip_legs) <= 1000000
     OR row_number() OVER (ORDER BY md5('42|' || nk_ota_localizer_id || '|' || CAST(leg AS VARCHAR))) <= 1000000"""

ATTACH_SEGMENT_SQL = """
SELECT l.nk_ota_localizer_id AS purchase_id, l.leg, l.fk_contact AS customer, l.purchase_datetime AS ts,
       c.cluster AS segment
FROM trip_legs l LEFT JOIN customer_profiles c ON c.fk_contact = l.fk_contact"""

ENCODE_CATEGORIES_SQL = f"""WITH {HISTORY_CTE},
V AS (
  SELECT DISTINCT 'mode_route' AS "column", mode_route AS value FROM H
  UNION SELECT DISTINCT 'mode_carrier', mode_carrier FROM H
  UNION SELECT DISTINCT 'previous_route', previous_route FROM H
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
FROM V WHERE value IS NOT NULL"""

ENCODE_ROUTE_LABEL_SQL = f"""WITH {HISTORY_CTE}
SELECT route, CAST(row_number() OVER (ORDER BY route) - 1 AS INTEGER) AS label
FROM (SELECT DISTINCT next_route AS route FROM KEPT)"""

_SPLIT_CTE = f"""{HISTORY_CTE},
SP0 AS (
  SELECT *, md5('42|' || purchase_id || '|' || CAST(leg AS VARCHAR)) AS h,
         count(*) OVER (PARTITION BY next_route) AS class_n
  FROM KEPT
),
SP AS (
  SELECT *, row_number() OVER (PARTITION BY next_route ORDER BY h, customer, ts, seq) <= round(class_n * 0.2) AS is_test
  FROM SP0
)"""

STRATIFIED_SPLIT_SQL = f"WITH {_SPLIT_CTE} SELECT purchase_id, leg, customer, next_route, is_test FROM SP"

MAJORITY_BASELINE_SQL = f"""WITH {_SPLIT_CTE},
BEST AS (
  SELECT next_route AS route FROM SP WHERE NOT is_test GROUP BY next_route
  ORDER BY count(*) DESC, next_route ASC LIMIT 1
)
SELECT (SELECT route FROM BEST) AS route, count(*) AS n_test,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE avg(CASE WHEN next_route = (SELECT route FROM BEST) THEN 1.0 ELSE 0.0 END) END AS accuracy
FROM SP WHERE is_test"""

_REPORT_BODY = """
C AS (SELECT {g}actual, predicted, count(*) AS n FROM P GROUP BY ALL),
LBL AS (SELECT DISTINCT {g}actual AS label FROM C UNION SELECT DISTINCT {g}predicted FROM C),
PER AS (
  SELECT {lg}l.label,
         coalesce((SELECT sum(n) FROM C WHERE C.actual = l.label AND C.predicted = l.label{gc}), 0) AS correct,
         coalesce((SELECT sum(n) FROM C WHERE C.predicted = l.label{gc}), 0) AS npred,
         coalesce((SELECT sum(n) FROM C WHERE C.actual = l.label{gc}), 0) AS support
  FROM LBL l
),
PR AS (
  SELECT {g2}label,
         CASE WHEN npred = 0 THEN 0.0 ELSE correct / npred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall,
         CAST(support AS BIGINT) AS support
  FROM PER
),
PRF AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM PR
)
SELECT {g2}label, precision, recall, f1, support FROM PRF
UNION ALL
SELECT {g2}'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM PRF GROUP BY ALL
UNION ALL
SELECT {g2}'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM PRF GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = (
    f"WITH {HISTORY_CTE},\nP AS (SELECT next_route AS actual, mode_route AS predicted FROM KEPT),"
    + _REPORT_BODY.format(g="", lg="", gc="", g2="")
)

REPORT_BY_SEGMENT_SQL = (
    f"WITH {HISTORY_CTE},\nP AS (SELECT c.cluster AS segment, k.next_route AS actual, k.mode_route AS predicted "
    "FROM KEPT k LEFT JOIN customer_profiles c ON c.fk_contact = k.customer),"
    + _REPORT_BODY.format(
        g="segment, ", lg="l.segment, ", gc=" AND C.segment IS NOT DISTINCT FROM l.segment", g2="segment, "
    )
)

PREDICTION_ACCURACY_SQL = f"""WITH {HISTORY_CTE}
SELECT count(*) AS n, count(*) FILTER (WHERE next_route = mode_route) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE next_route = mode_route)) / count(*) END AS accuracy
FROM KEPT"""

RMSE_SQL = f"""WITH {HISTORY_CTE}
SELECT count(*) AS n, sqrt(avg((days_to_next - prior_mean_gap) * (days_to_next - prior_mean_gap))) AS rmse
FROM LAB"""

ROUTE_FLOWS_SQL = f"""WITH {LEGS_CTE},
M AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM L),
R AS (
  SELECT month, origin, destination, count(*) AS n_legs, coalesce(sum(tickets), 0) AS n_tickets,
         coalesce(sum(leg_value * tickets) FILTER (NOT isnan(leg_value * tickets)), 0) AS value,
         count(DISTINCT customer) AS n_customers, count(DISTINCT carrier) AS n_carriers
  FROM M GROUP BY month, origin, destination
),
K AS (
  SELECT month, origin, destination, carrier, count(*) AS n,
         row_number() OVER (PARTITION BY month, origin, destination ORDER BY count(*) DESC, carrier) AS place
  FROM M WHERE carrier IS NOT NULL GROUP BY month, origin, destination, carrier
)
SELECT R.*, K.carrier AS main_carrier, K.n / R.n_legs AS main_share, coalesce(B.n_legs, 0) AS n_back
FROM R
LEFT JOIN K ON place = 1 AND K.month IS NOT DISTINCT FROM R.month AND K.origin IS NOT DISTINCT FROM R.origin
  AND K.destination IS NOT DISTINCT FROM R.destination
LEFT JOIN R B ON B.month IS NOT DISTINCT FROM R.month AND B.origin IS NOT DISTINCT FROM R.destination
  AND B.destination IS NOT DISTINCT FROM R.origin"""
