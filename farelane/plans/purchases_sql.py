"""Expected-result SQL (DuckDB dialect) for the jobs in ``farelane.plans.purchases``.

Each constant states what one job returns over a view ``ticket_purchases``.
"""

from __future__ import annotations

from farelane.plans.legs_sql import _days

PURCHASE_COLUMNS_SQL = (
    "nk_ota_localizer_id, fk_contact, date_purchase, time_purchase, place_origin_departure, "
    "place_destination_departure, place_origin_return, place_destination_return, "
    "fk_departure_ota_bus_company, fk_return_ota_bus_company, gmv_success, total_tickets_quantity_success"
)

RAW_CTE = """
P AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_purchase, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(time_purchase, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(date_purchase || ' ' || time_purchase, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN total_tickets_quantity_success IS NULL OR total_tickets_quantity_success = 0 THEN NULL
              ELSE gmv_success / total_tickets_quantity_success END AS ticket_price,
         coalesce(place_origin_return <> '0', false) AS is_round_trip
  FROM ticket_purchases
),
W AS (
  SELECT * FROM P
  WHERE ts > (SELECT max(ts) FROM P) - INTERVAL 365 DAY AND ts <= (SELECT max(ts) FROM P)
),
PAID AS (
  SELECT *, CASE WHEN is_round_trip THEN ticket_price / 2 ELSE ticket_price END AS leg_value
  FROM W WHERE gmv_success > 0 AND NOT isnan(gmv_success)
),
RL AS (
  SELECT nk_ota_localizer_id AS purchase_id, coalesce(fk_contact, '0') AS customer,
         coalesce(place_origin_departure, '0') AS origin, coalesce(place_destination_departure, '0') AS destination,
         coalesce(fk_departure_ota_bus_company, '0') AS carrier, gmv_success AS amount,
         total_tickets_quantity_success AS tickets, ts, ticket_price, leg_value, 0 AS leg
  FROM PAID
  UNION ALL
  SELECT nk_ota_localizer_id, coalesce(fk_contact, '0'), coalesce(place_origin_return, '0'),
         coalesce(place_destination_return, '0'), coalesce(fk_return_ota_bus_company, '0'), gmv_success,
         total_tickets_quantity_success, ts, ticket_price, leg_value, 1
  FROM PAID WHERE is_round_trip
),
RLD AS (
  SELECT nk_ota_localizer_id AS purchase_id, coalesce(fk_contact, '0') AS customer,
         coalesce(place_origin_departure, '0') AS origin, coalesce(place_destination_departure, '0') AS destination,
         coalesce(fk_departure_ota_bus_company, '0') AS carrier, gmv_success AS amount,
         total_tickets_quantity_success AS tickets, ts, ticket_price, leg_value, leg
  FROM PAID, (SELECT 0 AS leg UNION ALL SELECT 1) legs
  WHERE leg = 0 OR is_round_trip
)"""

LEG_COLUMNS_SQL = "purchase_id, customer, origin, destination, carrier, amount, tickets, ts, ticket_price, leg_value, leg"

READ_PURCHASES_SQL = f"SELECT {PURCHASE_COLUMNS_SQL} FROM ticket_purchases"

PURCHASE_TIMESTAMP_SQL = f"WITH {RAW_CTE} SELECT nk_ota_localizer_id AS purchase_id, date_purchase, time_purchase, ts FROM P"

TRAILING_WINDOW_SQL = f"""WITH {RAW_CTE}
SELECT nk_ota_localizer_id AS purchase_id, fk_contact AS customer, ts, gmv_success AS amount,
       total_tickets_quantity_success AS tickets
FROM W"""

PAID_PURCHASES_SQL = """
SELECT nk_ota_localizer_id AS purchase_id, fk_contact AS customer, gmv_success AS amount,
       total_tickets_quantity_success AS tickets
FROM ticket_purchases WHERE gmv_success > 0 AND NOT isnan(gmv_success)"""

TICKET_PRICE_SQL = f"""WITH {RAW_CTE}
SELECT nk_ota_localizer_id AS purchase_id, gmv_success AS amount, total_tickets_quantity_success AS tickets,
       ticket_price
FROM P"""

LEG_VALUE_SQL = f"""WITH {RAW_CTE}
SELECT nk_ota_localizer_id AS purchase_id, is_round_trip, ticket_price,
       CASE WHEN is_round_trip THEN ticket_price / 2 ELSE ticket_price END AS leg_value
FROM P"""

UNFOLD_LEGS_SQL = f"WITH {RAW_CTE} SELECT {LEG_COLUMNS_SQL} FROM RL"
UNFOLD_LEGS_DUPLICATE_RETURN_SQL = f"WITH {RAW_CTE} SELECT {LEG_COLUMNS_SQL} FROM RLD"

_PSEUDONYM_ORDER = (
    "customer, ts NULLS FIRST, leg NULLS FIRST, purchase_id NULLS FIRST, origin NULLS FIRST, "
    "destination NULLS FIRST, carrier NULLS FIRST, amount NULLS FIRST, tickets NULLS FIRST, "
    "ticket_price NULLS FIRST, leg_value NULLS FIRST"
)

DICTIONARIES_CTE = f"""{RAW_CTE},
PLS AS (
  SELECT 0 AS ci, origin AS value, * FROM RL
  UNION ALL SELECT 1, destination, * FROM RL
),
PLO AS (SELECT value, row_number() OVER (ORDER BY ci, {_PSEUDONYM_ORDER}) AS r FROM PLS),
PLACES AS (
  SELECT value AS place, 'rodoviaria_' || CAST(row_number() OVER (ORDER BY min(r)) AS VARCHAR) AS label
  FROM PLO WHERE value <> '0' GROUP BY value
),
CRO AS (SELECT carrier AS value, row_number() OVER (ORDER BY {_PSEUDONYM_ORDER}) AS r FROM RL),
CARRIERS AS (
  SELECT value AS carrier, 'empresa_' || CAST(row_number() OVER (ORDER BY min(r)) AS VARCHAR) AS label
  FROM CRO WHERE value NOT IN ('0', '1') GROUP BY value
),
CUSTOMERS AS (
  SELECT customer, 'cliente_' || CAST(row_number() OVER (ORDER BY customer) AS VARCHAR) AS label
  FROM (SELECT DISTINCT customer FROM RL WHERE customer <> '0')
),
PL AS (
  SELECT l.purchase_id, coalesce(cu.label, l.customer) AS customer, coalesce(po.label, l.origin) AS origin,
         coalesce(pd.label, l.destination) AS destination, coalesce(ca.label, l.carrier) AS carrier,
         l.amount, l.tickets, l.ts, l.ticket_price, l.leg_value, l.leg
  FROM RL l
  LEFT JOIN PLACES po ON po.place = l.origin
  LEFT JOIN PLACES pd ON pd.place = l.destination
  LEFT JOIN CARRIERS ca ON ca.carrier = l.carrier
  LEFT JOIN CUSTOMERS cu ON cu.customer = l.customer
)"""

PLACE_PSEUDONYMS_SQL = f"WITH {DICTIONARIES_CTE} SELECT place, label FROM PLACES"
CARRIER_PSEUDONYMS_SQL = f"WITH {DICTIONARIES_CTE} SELECT carrier, label FROM CARRIERS"
CUSTOMER_PSEUDONYMS_SQL = f"WITH {DICTIONARIES_CTE} SELECT customer, label FROM CUSTOMERS"
PREPARE_LEGS_SQL = f"WITH {DICTIONARIES_CTE} SELECT {LEG_COLUMNS_SQL} FROM PL"


def _features_over(legs: str) -> str:
    return f"""
FA AS (SELECT max(ts) AS anchor FROM {legs}),
FS AS (
  SELECT customer, max(ts) AS last_ts, count(*) AS frequency,
         coalesce(sum(CASE WHEN isnan(leg_value) THEN NULL ELSE leg_value END), 0.0) AS monetary,
         avg(CASE WHEN isnan(leg_value) THEN NULL ELSE leg_value END) AS mean_ticket,
         stddev_samp(CASE WHEN isnan(leg_value) THEN NULL ELSE leg_value END) AS std_ticket,
         count(DISTINCT destination) AS n_destinations, count(DISTINCT carrier) AS n_carriers,
         count(DISTINCT month(ts)) AS n_months, count(DISTINCT isodow(ts)) AS n_weekdays
  FROM {legs} GROUP BY customer
),
FG0 AS (SELECT customer, ts, lead(ts) OVER (PARTITION BY customer ORDER BY ts) AS nts FROM {legs}),
FG AS (SELECT customer, avg({_days('ts', 'nts')}) AS mean_gap, min({_days('ts', 'nts')}) AS min_gap FROM FG0 GROUP BY customer),
FF AS (
  SELECT FS.customer, {_days('FS.last_ts', 'FA.anchor')} AS recency, CAST(FS.frequency AS BIGINT) AS frequency,
         FS.monetary, FS.mean_ticket, FS.std_ticket, FG.mean_gap, CAST(FG.min_gap AS BIGINT) AS min_gap,
         CAST(FS.n_destinations AS BIGINT) AS n_destinations, CAST(FS.n_carriers AS BIGINT) AS n_carriers,
         CAST(FS.n_months AS BIGINT) AS n_months, CAST(FS.n_weekdays AS BIGINT) AS n_weekdays
  FROM FS CROSS JOIN FA LEFT JOIN FG ON FG.customer = FS.customer
)"""


CUSTOMER_FEATURES_SQL = f"""WITH {RAW_CTE},{_features_over('RL')}
SELECT customer, recency, frequency, monetary, mean_ticket, std_ticket, mean_gap, n_destinations,
       n_carriers, n_months, n_weekdays
FROM FF"""

REPURCHASE_FROM_RAW_SQL = f"""WITH {RAW_CTE},{_features_over('RL')}
SELECT customer, recency, frequency, monetary,
       CAST(recency <= 3 OR frequency >= 2 AS INTEGER) AS buy_7d,
       CAST(recency <= 15 OR frequency >= 2 AS INTEGER) AS buy_30d,
       min_gap
FROM FF"""

FULL_RUN_SQL = f"""WITH {DICTIONARIES_CTE},{_features_over('PL')}
SELECT customer, recency, frequency, monetary,
       CAST(recency <= 3 OR frequency >= 2 AS INTEGER) AS buy_7d,
       CAST(recency <= 15 OR frequency >= 2 AS INTEGER) AS buy_30d,
       min_gap
FROM FF"""

_RAW_OUTLIER_CTE = f"""WITH {RAW_CTE},{_features_over('RL')},
Q AS (
  SELECT quantile_cont(recency, 0.25) AS r1, quantile_cont(recency, 0.75) AS r3,
         quantile_cont(frequency, 0.25) AS f1, quantile_cont(frequency, 0.75) AS f3,
         quantile_cont(monetary, 0.25) AS m1, quantile_cont(monetary, 0.75) AS m3,
         quantile_cont(mean_ticket, 0.25) AS t1, quantile_cont(mean_ticket, 0.75) AS t3,
         quantile_cont(n_destinations, 0.25) AS d1, quantile_cont(n_destinations, 0.75) AS d3,
         quantile_cont(n_carriers, 0.25) AS c1, quantile_cont(n_carriers, 0.75) AS c3
  FROM FF
),
SEG AS (
  SELECT FF.*,
    CASE WHEN coalesce(recency < r1 - 1.5 * (r3 - r1) OR recency > r3 + 1.5 * (r3 - r1), false)
           OR coalesce(frequency < f1 - 1.5 * (f3 - f1) OR frequency > f3 + 1.5 * (f3 - f1), false)
           OR coalesce(monetary < m1 - 1.5 * (m3 - m1) OR monetary > m3 + 1.5 * (m3 - m1), false)
           OR coalesce(mean_ticket < t1 - 1.5 * (t3 - t1) OR mean_ticket > t3 + 1.5 * (t3 - t1), false)
           OR coalesce(n_destinations < d1 - 1.5 * (d3 - d1) OR n_destinations > d3 + 1.5 * (d3 - d1), false)
           OR coalesce(n_carriers < c1 - 1.5 * (c3 - c1) OR n_carriers > c3 + 1.5 * (c3 - c1), false)
         THEN 'outliers' ELSE 'cluster_' || CAST(least(frequency, 4) AS VARCHAR) END AS segment
  FROM FF CROSS JOIN Q
)"""

RAW_SEGMENT_PROFILE_SQL = f"""{_RAW_OUTLIER_CTE},
MED AS (
  SELECT segment, count(*) AS n_customers,
         median(recency) AS median_recency, median(frequency) AS median_frequency,
         median(monetary) AS median_monetary, median(mean_ticket) AS median_mean_ticket,
         median(n_destinations) AS median_n_destinations
  FROM SEG GROUP BY segment
),
OV AS (SELECT median(median_mean_ticket) AS overall FROM MED)
SELECT segment, n_customers, CAST(median_recency AS DOUBLE) AS median_recency,
       CAST(median_frequency AS DOUBLE) AS median_frequency, median_monetary, median_mean_ticket,
       CAST(median_n_destinations AS DOUBLE) AS median_n_destinations,
       CASE WHEN segment = 'outliers' THEN 'Outliers'
            WHEN median_frequency >= 4 THEN 'Clientes muito frequentes'
            WHEN median_frequency = 3 THEN 'Clientes frequentes'
            WHEN median_frequency = 2 THEN 'Clientes ocasionais'
            WHEN median_frequency = 1 AND coalesce(median_mean_ticket > (SELECT overall FROM OV), false)
              THEN 'Clientes de ticket alto e baixa frequência'
            WHEN median_frequency = 1 THEN 'Clientes de baixo valor'
            ELSE 'Outros' END AS segment_name
FROM MED"""

REPURCHASE_BACKTEST_SQL = f"""WITH {RAW_CTE},
A AS (SELECT max(ts) AS latest FROM P),
B AS (
  SELECT coalesce(fk_contact, '0') AS customer, ts, CASE WHEN is_round_trip THEN 2 ELSE 1 END AS n_legs
  FROM P WHERE gmv_success > 0 AND NOT isnan(gmv_success) AND ts IS NOT NULL
),
C AS (
  SELECT unnest(generate_series(
    date_trunc('month', (SELECT min(ts) FROM B)), (SELECT latest FROM A), INTERVAL 1 MONTH)) AS c
),
K AS (SELECT c FROM C, A WHERE c + INTERVAL 30 DAY <= latest),
F AS (
  SELECT c, customer, {_days('max(ts)', 'c')} AS recency, sum(n_legs) AS frequency
  FROM K JOIN B ON ts > c - INTERVAL 365 DAY AND ts <= c GROUP BY c, customer
),
H AS (SELECT 7 AS horizon, 3 AS most UNION ALL SELECT 30, 15),
J AS (
  SELECT c, horizon, recency <= most OR frequency >= 2 AS flagged,
         EXISTS (SELECT 1 FROM B WHERE B.customer = F.customer AND B.ts > c AND B.ts <= c + horizon * INTERVAL 1 DAY) AS bought
  FROM F, H
),
N AS (
  SELECT CAST(c AS DATE) AS cutoff, horizon, count(*) AS n_customers, count(*) FILTER (flagged) AS n_flagged,
         count(*) FILTER (bought) AS n_bought, count(*) FILTER (flagged AND bought) AS n_hits
  FROM J GROUP BY c, horizon
)
SELECT *, CASE WHEN n_flagged = 0 THEN 0 ELSE n_hits / n_flagged END AS precision,
       CASE WHEN n_bought = 0 THEN 0 ELSE n_hits / n_bought END AS recall
FROM N"""

AUDIT_PURCHASES_SQL = f"""WITH {RAW_CTE},
Q AS (
  SELECT *, row_number() OVER (PARTITION BY {PURCHASE_COLUMNS_SQL}) AS copy,
         hash(({PURCHASE_COLUMNS_SQL})) AS variant
  FROM P
),
V AS (SELECT nk_ota_localizer_id AS id, count(DISTINCT variant) AS variants FROM Q GROUP BY 1),
G AS (
  SELECT Q.*, variants, coalesce(place_origin_return, '') NOT IN ('', '0') AS goes_from,
         coalesce(place_destination_return, '') NOT IN ('', '0') AS goes_to
  FROM Q JOIN V ON nk_ota_localizer_id IS NOT DISTINCT FROM id
)
SELECT nk_ota_localizer_id AS purchase_id, 'time' AS problem FROM G WHERE ts IS NULL
UNION ALL SELECT nk_ota_localizer_id, 'customer' FROM G WHERE coalesce(fk_contact, '') = ''
UNION ALL SELECT nk_ota_localizer_id, 'place' FROM G
  WHERE coalesce(place_origin_departure, '') = '' OR coalesce(place_destination_departure, '') = ''
UNION ALL SELECT nk_ota_localizer_id, 'return' FROM G WHERE goes_from <> goes_to
UNION ALL SELECT nk_ota_localizer_id, 'amount' FROM G WHERE gmv_success IS NULL OR NOT isfinite(gmv_success)
UNION ALL SELECT nk_ota_localizer_id, 'tickets' FROM G WHERE coalesce(total_tickets_quantity_success, 0) < 1
UNION ALL SELECT nk_ota_localizer_id, 'copy' FROM G WHERE copy > 1
UNION ALL SELECT nk_ota_localizer_id, 'conflict' FROM G WHERE variants > 1"""

PURCHASE_PSEUDONYMS_SQL = f"""WITH {RAW_CTE}
SELECT purchase_id, 'compra_' || row_number() OVER (ORDER BY purchase_id) AS label
FROM (SELECT DISTINCT purchase_id FROM RL WHERE purchase_id IS NOT NULL)"""
