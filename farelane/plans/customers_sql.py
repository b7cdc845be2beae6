"""Expected-result SQL (DuckDB dialect) for the jobs in ``farelane.plans.customers``.

Each constant states what one job returns over the views ``customer_profiles``
and ``segment_names``.  Quantiles are DuckDB's exact ``quantile_cont``.
"""

from __future__ import annotations

_FEATURES6 = ["recencia", "frequencia", "monetario", "ticket_medio", "destinos_unicos", "empresas_diferentes"]
_PROFILE5 = ["recencia", "frequencia", "monetario", "ticket_medio", "destinos_unicos"]
_MEDIAN_NAMES = {
    "recencia": "median_recency",
    "frequencia": "median_frequency",
    "monetario": "median_monetary",
    "ticket_medio": "median_mean_ticket",
    "destinos_unicos": "median_n_destinations",
}


def _v(c: str) -> str:
    """The column as a double with NaN treated as missing."""
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _flag(c: str, src: str = "") -> str:
    q1, q3 = f"{src}q1_{c}", f"{src}q3_{c}"
    return f"coalesce({_v(c)} < {q1} - 1.5 * ({q3} - {q1}) OR {_v(c)} > {q3} + 1.5 * ({q3} - {q1}), false)"


_QUARTILES = ",\n  ".join(
    f"quantile_cont({_v(c)}, 0.25) AS q1_{c}, quantile_cont({_v(c)}, 0.75) AS q3_{c}" for c in _FEATURES6
)

OUTLIER_CTE = f"""
Q AS (SELECT {_QUARTILES} FROM customer_profiles),
O AS (
  SELECT c.*, ({' OR '.join(_flag(f) for f in _FEATURES6)}) AS is_outlier
  FROM customer_profiles c CROSS JOIN Q
)"""

IQR_OUTLIERS_SQL = f"WITH {OUTLIER_CTE} SELECT fk_contact AS customer, is_outlier FROM O"

_INLIER_STATS = ",\n  ".join(
    f"quantile_cont({_v(c)}, 0.5) AS m_{c}, quantile_cont({_v(c)}, 0.75) - quantile_cont({_v(c)}, 0.25) AS i_{c}"
    for c in _FEATURES6
)
_SCALED_NAMES = {
    "recencia": "recency",
    "frequencia": "frequency",
    "monetario": "monetary",
    "ticket_medio": "mean_ticket",
    "destinos_unicos": "n_destinations",
    "empresas_diferentes": "n_carriers",
}


def _scaled(c: str) -> str:
    raw = f"({_v(c)} - m_{c}) / CASE WHEN i_{c} = 0 THEN 1 ELSE i_{c} END"
    return f"CASE WHEN {raw} IS NULL OR isnan({raw}) OR isinf({raw}) THEN 0.0 ELSE {raw} END AS {_SCALED_NAMES[c]}"


ROBUST_SCALE_SQL = f"""WITH {OUTLIER_CTE},
I AS (SELECT * FROM O WHERE NOT is_outlier),
S AS (SELECT {_INLIER_STATS} FROM I)
SELECT fk_contact AS customer, {', '.join(_scaled(c) for c in _FEATURES6)}
FROM I CROSS JOIN S"""

_NUMERIC10 = [
    "recencia", "frequencia", "monetario", "ticket_medio", "destinos_unicos", "tempo_entre_compras",
    "std_valor_trecho", "empresas_diferentes", "meses_distintos", "dias_semana_distintos",
]


def _zero(c: str) -> str:
    d = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN {d} IS NULL OR isnan({d}) OR isinf({d}) THEN 0.0 ELSE {d} END AS {c}"


SANITIZE_FEATURES_SQL = f"SELECT fk_contact AS customer, {', '.join(_zero(c) for c in _NUMERIC10)} FROM customer_profiles"

COUNT_NON_FINITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS n_nan, "
    f"count(*) FILTER (WHERE isinf(CAST({c} AS DOUBLE))) AS n_infinite FROM customer_profiles"
    for c in _NUMERIC10
)

REPURCHASE_FLAGS_SQL = """
SELECT fk_contact AS customer, recencia AS recency, frequencia AS frequency,
       CAST(recencia <= 3 OR frequencia >= 2 AS INTEGER) AS buy_7d,
       CAST(recencia <= 15 OR frequencia >= 2 AS INTEGER) AS buy_30d
FROM customer_profiles"""

_MEDIANS = ",\n         ".join(f"CAST(median({_v(c)}) AS DOUBLE) AS {_MEDIAN_NAMES[c]}" for c in _PROFILE5)

MEDIANS_CTE = f"""
MED AS (
  SELECT cluster AS segment, count(*) AS n_customers,
         {_MEDIANS}
  FROM customer_profiles GROUP BY cluster
),
OV AS (SELECT median(median_mean_ticket) AS overall FROM MED),
NAMED AS (
  SELECT *,
    CASE WHEN segment = 'outliers' THEN 'Outliers'
         WHEN median_frequency >= 4 THEN 'Clientes muito frequentes'
         WHEN median_frequency = 3 THEN 'Clientes frequentes'
         WHEN median_frequency = 2 THEN 'Clientes ocasionais'
         WHEN median_frequency = 1 AND coalesce(median_mean_ticket > (SELECT overall FROM OV), false)
           THEN 'Clientes de ticket alto e baixa frequência'
         WHEN median_frequency = 1 THEN 'Clientes de baixo valor'
         ELSE 'Outros' END AS segment_name
  FROM MED
)"""

SEGMENT_MEDIANS_SQL = f"""WITH {MEDIANS_CTE}
SELECT CAST(row_number() OVER (ORDER BY median_frequency DESC NULLS LAST, segment ASC) AS INTEGER) AS pos,
       segment, median_recency, median_frequency, median_monetary, median_mean_ticket, median_n_destinations
FROM MED"""

NAME_SEGMENTS_SQL = f"WITH {MEDIANS_CTE} SELECT segment, median_frequency, median_mean_ticket, segment_name FROM NAMED"

SEGMENT_PROFILE_SQL = f"""WITH {MEDIANS_CTE}
SELECT segment, n_customers, median_recency, median_frequency, median_monetary, median_mean_ticket,
       median_n_destinations, segment_name
FROM NAMED"""

LABEL_SEGMENTS_SQL = f"""WITH {MEDIANS_CTE}
SELECT c.fk_contact AS customer, c.cluster AS segment, n.segment_name AS rule_name,
       coalesce(s.segment_name, c.cluster) AS table_name
FROM customer_profiles c
LEFT JOIN NAMED n ON n.segment = c.cluster
LEFT JOIN segment_names s ON s.cluster = c.cluster"""

SEGMENT_SIZES_SQL = "SELECT cluster AS segment, count(*) AS n FROM customer_profiles GROUP BY cluster"

_STACK5 = "\n  UNION ALL ".join(
    f"SELECT cluster AS segment, '{c}' AS feature, {_v(c)} AS value FROM customer_profiles" for c in _PROFILE5
)

SEGMENT_BOX_STATS_SQL = f"""WITH V AS (
  {_STACK5}
),
NV AS (SELECT * FROM V WHERE value IS NOT NULL),
QQ AS (
  SELECT segment, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM NV GROUP BY segment, feature
)
SELECT v.segment, v.feature, count(*) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median, any_value(q.q3) AS q3,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low,
       max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_fliers
FROM NV v JOIN QQ q ON q.segment = v.segment AND q.feature = v.feature
GROUP BY v.segment, v.feature"""

_INLIERS = "SELECT * FROM customer_profiles WHERE cluster IS NULL OR cluster <> 'outliers'"

_RANGES = ", ".join(f"min({_v(c)}) AS lo_{c}, max({_v(c)}) AS hi_{c}" for c in _PROFILE5)


def _bin_sql(c: str) -> str:
    return (
        f"CASE WHEN {_v(c)} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 1 "
        f"ELSE least(CAST(floor(10.0 * ({_v(c)} - lo_{c}) / (hi_{c} - lo_{c})) AS INTEGER) + 1, 10) END AS b_{c}"
    )


_PAIRS = [(x, y) for i, x in enumerate(_PROFILE5) for y in _PROFILE5[i + 1 :]]

SEGMENT_PAIR_BINS_SQL = f"""WITH I AS ({_INLIERS}),
R AS (SELECT {_RANGES} FROM I),
B AS (SELECT cluster AS segment, {', '.join(_bin_sql(c) for c in _PROFILE5)} FROM I CROSS JOIN R),
PAIRS AS (
  {' UNION ALL '.join(f"SELECT segment, '{x}' AS x, '{y}' AS y, b_{x} AS x_bin, b_{y} AS y_bin FROM B" for x, y in _PAIRS)}
)
SELECT segment, x, y, x_bin, y_bin, count(*) AS n FROM PAIRS
WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL"""

_STACK5_INLIERS = "\n  UNION ALL ".join(
    f"SELECT cluster AS segment, '{c}' AS feature, {_v(c)} AS value, lo_{c} AS lo, hi_{c} AS hi FROM I CROSS JOIN R"
    for c in _PROFILE5
)

SEGMENT_DENSITY_SQL = f"""WITH I AS ({_INLIERS}),
R AS (SELECT {_RANGES} FROM I),
V AS (
  {_STACK5_INLIERS}
),
NV AS (SELECT * FROM V WHERE value IS NOT NULL),
TOT AS (SELECT feature, count(*) AS big_n FROM NV GROUP BY feature),
PAR AS (
  SELECT segment, feature, count(*) AS n, stddev_samp(value) AS sd, count(DISTINCT value) AS nd,
         any_value(lo) AS lo, any_value(hi) AS hi
  FROM NV GROUP BY segment, feature
),
G AS (SELECT range AS i FROM range(200)),
PT AS (
  SELECT p.segment, p.feature, g.i, p.lo + g.i * (p.hi - p.lo) / 199.0 AS x, p.n, t.big_n,
         p.sd * pow(p.n, -0.2) AS h
  FROM PAR p JOIN TOT t ON t.feature = p.feature CROSS JOIN G
  WHERE p.nd >= 2
)
SELECT pt.segment, pt.feature, CAST(pt.i AS INTEGER) AS i, pt.x,
       (pt.n / pt.big_n) / (pt.n * pt.h * sqrt(2 * pi())) * sum(exp(-0.5 * ((pt.x - v.value) / pt.h) * ((pt.x - v.value) / pt.h))) AS density
FROM PT pt JOIN NV v ON v.segment = pt.segment AND v.feature = pt.feature
GROUP BY pt.segment, pt.feature, pt.i, pt.x, pt.n, pt.big_n, pt.h"""

SAMPLE_INLIERS_SQL = """
SELECT * FROM customer_profiles WHERE cluster IS NULL OR cluster <> 'outliers'
ORDER BY md5('42|' || fk_contact), fk_contact LIMIT 1000"""

SEGMENT_REPURCHASE_SUMMARY_SQL = """
SELECT cluster AS segment, count(*) AS n,
       count(*) FILTER (WHERE recencia <= 3 OR frequencia >= 2) AS n_buy_7d,
       count(*) FILTER (WHERE recencia <= 15 OR frequencia >= 2) AS n_buy_30d,
       (count(*) FILTER (WHERE recencia <= 3 OR frequencia >= 2)) / count(*) AS share_buy_7d,
       (count(*) FILTER (WHERE recencia <= 15 OR frequencia >= 2)) / count(*) AS share_buy_30d
FROM customer_profiles GROUP BY cluster"""
