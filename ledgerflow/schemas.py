"""Schemas of the warehouse tables and of the JSON records they carry.

All timestamps are wall-clock UTC without a zone (``timestamp_ntz``) and
all money is ``decimal(14,2)``; surrogate ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAGING_DDL = "id bigint, update_ts timestamp_ntz, value string"
DIMENSION_DDL = "_id string, name string"
DELIVERIES_DDL = (
    "id bigint, order_id string, order_ts timestamp_ntz, delivery_id string, "
    "courier_id string, address string, delivery_ts timestamp_ntz, rate int, "
    "sum decimal(14,2), tip_sum decimal(14,2)"
)
LEDGER_DDL = (
    "id bigint, courier_id string, courier_name string, settlement_year int, "
    "settlement_month int, orders_count int, orders_total_sum decimal(14,2), "
    "rate_avg decimal(14,2), order_processing_fee decimal(14,2), "
    "courier_order_sum decimal(14,2), courier_tips_sum decimal(14,2), "
    "courier_reward_sum decimal(14,2)"
)
API_PAGES_DDL = (
    "page_id bigint, extract_id bigint, endpoint string, request_from string, "
    "sort_field string, page_limit int, page_offset bigint, status int, "
    "fetched_at timestamp_ntz, body string"
)

# The seven warehouse tables: three staging logs, three detail tables and the mart.
TABLE_DDL: dict[str, str] = {
    "stg_couriers": STAGING_DDL,
    "stg_restaurants": STAGING_DDL,
    "stg_deliveries": STAGING_DDL,
    "dds_couriers": DIMENSION_DDL,
    "dds_restaurants": DIMENSION_DDL,
    "dds_deliveries": DELIVERIES_DDL,
    "dm_courier_ledger": LEDGER_DDL,
}
ALL_DDL: dict[str, str] = {**TABLE_DDL, "api_pages": API_PAGES_DDL}

WAREHOUSE_TABLES = tuple(TABLE_DDL)

# Fields of a courier or restaurant record, and of a delivery record, as the API sends them.
DIMENSION_FIELDS = ("_id", "name")
DELIVERY_FIELDS = (
    "order_id", "order_ts", "delivery_id", "courier_id", "address",
    "delivery_ts", "rate", "sum", "tip_sum",
)
# Delivery columns an upsert overwrites; the surrogate id is kept.
DELIVERY_VALUE_COLUMNS = (
    "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum",
)
# Columns stored as varchar(255) and so subject to the width rule.
DIMENSION_TEXT_FIELDS = ("_id", "name")
DELIVERY_TEXT_FIELDS = ("order_id", "delivery_id", "courier_id", "address")

LEDGER_KEY = ("courier_id", "settlement_year", "settlement_month")
LEDGER_MEASURES = (
    "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
    "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
)
LEDGER_COLUMNS = ("courier_id", "courier_name", "settlement_year", "settlement_month") + LEDGER_MEASURES

MONEY = T.DecimalType(14, 2)


def text_record_ddl(fields: tuple[str, ...]) -> str:
    """A struct DDL that reads every listed JSON field as text."""
    return ", ".join(f"`{f}` string" for f in fields)


def struct_type(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
