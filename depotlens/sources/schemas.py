"""Schemas for the shop's seven tables. All columns are nullable, and tables may have additional columns."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The monthly economic indicators, in file order.
INDICATORS = (
    "econ_act",
    "unemploy",
    "credit_cost",
    "ent_debt",
    "peo_debt",
    "perm_ext_inv",
    "bal_comex",
    "int_reserves",
    "nom_res",
    "prim_res",
    "gross_debt_gov",
    "net_debt_gov",
    "int_inv_pos",
    "inflation",
    "interest_rate",
    "usd_brl",
)

CUSTOMER_ZIP = "customer_zip_code_prefix"
GEOLOCATION_ZIP = "geolocation_zip_code_prefix"

_TEXT = StringType()
_WHOLE = LongType()
_NUMBER = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "orders": _schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, _TEXT)
    ),
    "customers": _schema(
        customer_id=_TEXT,
        customer_zip_code_prefix=_WHOLE,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "order_items": _schema(
        order_id=_TEXT,
        order_item_id=_WHOLE,
        product_id=_TEXT,
        seller_id=_TEXT,
        price=_NUMBER,
        freight_value=_NUMBER,
    ),
    "products": _schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_description=_TEXT,
        product_weight_g=_NUMBER,
        product_length_cm=_NUMBER,
        product_height_cm=_NUMBER,
        product_width_cm=_NUMBER,
    ),
    "sellers": _schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_WHOLE,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=_WHOLE,
        geolocation_lat=_TEXT,
        geolocation_lng=_TEXT,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "economic_indicators": _schema(date=_TEXT, **dict.fromkeys(INDICATORS, _NUMBER)),
}

TABLES = tuple(SCHEMAS)
