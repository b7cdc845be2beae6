"""Column names, schemas and orderings shared by the jobs.

The raw export and the stage tables keep the exporter's column names; inside
the library legs and customers use short English names.  The mappings below
are the single place where the two vocabularies meet.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns the raw purchase export must have, in the export's order.
PURCHASE_COLUMNS = [
    "nk_ota_localizer_id",
    "fk_contact",
    "date_purchase",
    "time_purchase",
    "place_origin_departure",
    "place_destination_departure",
    "place_origin_return",
    "place_destination_return",
    "fk_departure_ota_bus_company",
    "fk_return_ota_bus_company",
    "gmv_success",
    "total_tickets_quantity_success",
]

PURCHASE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in PURCHASE_COLUMNS[:10]]
    + [
        T.StructField("gmv_success", T.DoubleType(), True),
        T.StructField("total_tickets_quantity_success", T.IntegerType(), True),
    ]
)

# Sentinel codes that mean "unknown" and are never pseudonymized.
UNKNOWN_PLACE = "0"
UNKNOWN_CUSTOMER = "0"
UNKNOWN_CARRIERS = ("0", "1")

# Legs as the library handles them (and as the preparing stage writes them).
LEG_COLUMNS = [
    "purchase_id",
    "customer",
    "origin",
    "destination",
    "carrier",
    "amount",
    "tickets",
    "ts",
    "ticket_price",
    "leg_value",
    "leg",
]

LEGS_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.StringType(), True),
        T.StructField("customer", T.StringType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("carrier", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("tickets", T.IntegerType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("ticket_price", T.DoubleType(), True),
        T.StructField("leg_value", T.DoubleType(), True),
        T.StructField("leg", T.IntegerType(), True),
    ]
)

# Exported legs table (exporter names) -> library names.
EXPORT_TO_LEGS = {
    "nk_ota_localizer_id": "purchase_id",
    "fk_contact": "customer",
    "place_origin_departure": "origin",
    "place_destination_departure": "destination",
    "fk_departure_ota_bus_company": "carrier",
    "gmv_success": "amount",
    "total_tickets_quantity_success": "tickets",
    "purchase_datetime": "ts",
    "valor_passagem": "ticket_price",
    "valor_trecho": "leg_value",
    "leg": "leg",
}
LEGS_TO_EXPORT = {v: k for k, v in EXPORT_TO_LEGS.items()}
EXPORT_LEGS_SCHEMA = T.StructType([T.StructField(LEGS_TO_EXPORT[f.name], f.dataType, True) for f in LEGS_SCHEMA])

# Customer features that are no whole numbers.
FRACTIONS = ("monetary", "mean_ticket", "mean_gap", "std_ticket")

# Exported customer table (exporter names) -> library names.
EXPORT_TO_CUSTOMERS = {
    "fk_contact": "customer",
    "recencia": "recency",
    "frequencia": "frequency",
    "monetario": "monetary",
    "ticket_medio": "mean_ticket",
    "destinos_unicos": "n_destinations",
    "tempo_entre_compras": "mean_gap",
    "std_valor_trecho": "std_ticket",
    "empresas_diferentes": "n_carriers",
    "meses_distintos": "n_months",
    "dias_semana_distintos": "n_weekdays",
    "cluster": "segment",
}
CUSTOMERS_TO_EXPORT = {v: k for k, v in EXPORT_TO_CUSTOMERS.items()}
EXPORT_CUSTOMERS_SCHEMA = T.StructType([
    T.StructField(name, T.StringType() if name in ("fk_contact", "cluster") else T.DoubleType() if column in FRACTIONS else T.LongType(), True)
    for name, column in EXPORT_TO_CUSTOMERS.items()
])

CUSTOMER_FEATURE_COLUMNS = [
    "customer",
    "recency",
    "frequency",
    "monetary",
    "mean_ticket",
    "std_ticket",
    "mean_gap",
    "n_destinations",
    "n_carriers",
    "n_months",
    "n_weekdays",
]

# The repurchase table and the held-out route predictions, library names -> exporter names.
REPURCHASE_TO_EXPORT = {
    "customer": "fk_contact",
    "recency": "recencia",
    "frequency": "frequencia",
    "monetary": "monetario",
    "buy_7d": "preve_comprar_7_dias",
    "buy_30d": "preve_comprar_30_dias",
    "min_gap": "dias_ate_proxima",
}
PREDICTIONS_TO_EXPORT = {
    "customer": "fk_contact",
    "actual_route": "trecho_real",
    "predicted_route": "trecho_previsto",
    "segment": "cluster",
}

# Features used to fence outliers and to cluster customers.
CLUSTER_FEATURES = ["recency", "frequency", "monetary", "mean_ticket", "n_destinations", "n_carriers"]

# Features summarised per segment in the profile.
PROFILE_FEATURES = ["recency", "frequency", "monetary", "mean_ticket", "n_destinations"]

# Numeric columns of the customer table, in table order.
NUMERIC_CUSTOMER_COLUMNS = [
    "recency",
    "frequency",
    "monetary",
    "mean_ticket",
    "n_destinations",
    "mean_gap",
    "std_ticket",
    "n_carriers",
    "n_months",
    "n_weekdays",
]

# History order within one customer: time first, then a total order for ties.
# Outbound legs (leg 0) precede the return leg of the same purchase.
HISTORY_ORDER = [
    "ts",
    "leg",
    "purchase_id",
    "leg_value",
    "ticket_price",
    "amount",
    "tickets",
    "origin",
    "destination",
    "carrier",
]

# First-appearance order used to number pseudonyms: leg columns in table order.
PSEUDONYM_ORDER = [
    "ts",
    "leg",
    "purchase_id",
    "origin",
    "destination",
    "carrier",
    "amount",
    "tickets",
    "ticket_price",
    "leg_value",
]

# The fifteen model features, in model order.
MODEL_NUMERIC_FEATURES = [
    "recency",
    "seq",
    "prior_spend",
    "prior_mean_ticket",
    "n_destinations",
    "n_carriers",
    "n_months",
    "n_weekdays",
    "month",
    "weekday",
    "prior_mean_gap",
    "tenure",
]
MODEL_CATEGORICAL_FEATURES = ["mode_route", "mode_carrier", "previous_route"]
MODEL_FEATURES = MODEL_NUMERIC_FEATURES + MODEL_CATEGORICAL_FEATURES
