"""Column lists and declared schemas of the stored tables.

The stored tables are wide: one measure column per product, bank account or
ad channel.  The names below are the business configuration the whole
library agrees on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven products, in the column order of the stored daily tables.
PRODUCTS = [
    "ipl_cl",
    "ipl_pro",
    "rasuradora",
    "perfiladora",
    "repuestos",
    "exfoliante",
    "agua_de_rosas",
]

# Bank accounts of a balance snapshot, in stored column order.
BANK_ACCOUNTS = ["bbva", "brg", "mp", "mp_liberar", "shop", "lvp", "coppel"]

# Advertising channels of a weekly spend entry, in stored column order.
AD_CHANNELS = [
    "amazon",
    "mercado_libre",
    "facebook",
    "tiktok",
    "google",
    "ugc_y_colab",
    "otros",
]

# Marketplace codes written into mkp_name by the order loaders.
MKP_AMAZON = "amzn"
MKP_LIVERPOOL = "lvp"
MKP_MERCADO_LIBRE = "ml"
MKP_SHOPIFY = "shopify"

MONEY = T.DecimalType(18, 2)
STORED_MONEY = T.DecimalType(12, 2)


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


DAILY_UNITS = T.StructType(
    _fields(("store_id", T.LongType()), ("date", T.DateType()), ("mkp_name", T.StringType()))
    + _fields(*[(p, T.IntegerType()) for p in PRODUCTS])
)

DAILY_REVENUE = T.StructType(
    _fields(("store_id", T.LongType()), ("date", T.DateType()), ("mkp_name", T.StringType()))
    + _fields(*[(p, STORED_MONEY) for p in PRODUCTS])
)

BANK_SNAPSHOTS = T.StructType(
    _fields(("store_id", T.LongType()), ("date", T.DateType()))
    + _fields(*[(a, STORED_MONEY) for a in BANK_ACCOUNTS])
)

EXPENSE_ENTRIES = T.StructType(
    _fields(
        ("store_id", T.LongType()),
        ("date", T.DateType()),
        ("concept", T.StringType()),
        ("total", STORED_MONEY),
    )
)

AD_SPEND = T.StructType(
    _fields(("store_id", T.LongType()), ("date", T.DateType()))
    + _fields(*[(c, STORED_MONEY) for c in AD_CHANNELS])
)

# Declared schema and primary key of every stored table.
STORED_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "daily_units": (DAILY_UNITS, ["store_id", "date", "mkp_name"]),
    "daily_revenue": (DAILY_REVENUE, ["store_id", "date", "mkp_name"]),
    "bank_snapshots": (BANK_SNAPSHOTS, ["store_id", "date"]),
    "expense_entries": (EXPENSE_ENTRIES, ["store_id", "date", "concept"]),
    "ad_spend": (AD_SPEND, ["store_id", "date"]),
}

# Measure columns of each stored table.
MEASURES: dict[str, list[str]] = {
    "daily_units": PRODUCTS,
    "daily_revenue": PRODUCTS,
    "bank_snapshots": BANK_ACCOUNTS,
    "expense_entries": ["total"],
    "ad_spend": AD_CHANNELS,
}

# Long form of daily marketplace figures produced by the order loaders.
DAILY_FACTS = T.StructType(
    _fields(
        ("store_id", T.LongType()),
        ("date", T.DateType()),
        ("mkp_name", T.StringType()),
        ("product", T.StringType()),
        ("units", T.LongType()),
        ("revenue", MONEY),
    )
)


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


_PAGE_HEAD = dict(page_id=T.LongType(), store_id=T.LongType(), fetched_at=T.TimestampType())

# Nested schema of a landed Mercado Libre order page.
ML_ORDER_PAGE = _struct(
    **_PAGE_HEAD,
    paging=_struct(total=T.LongType(), offset=T.LongType(), limit=T.LongType()),
    results=T.ArrayType(
        _struct(
            id=T.LongType(),
            status=T.StringType(),
            date_created=T.StringType(),
            paid_amount=MONEY,
            order_items=T.ArrayType(
                _struct(
                    item=_struct(id=T.StringType(), title=T.StringType()),
                    quantity=T.IntegerType(),
                    unit_price=MONEY,
                    full_unit_price=MONEY,
                )
            ),
        )
    ),
)

# Nested schema of a landed Shopify order page.
SHOPIFY_ORDER_PAGE = _struct(
    **_PAGE_HEAD,
    orders=T.ArrayType(
        _struct(
            id=T.LongType(),
            created_at=T.StringType(),
            financial_status=T.StringType(),
            line_items=T.ArrayType(
                _struct(
                    name=T.StringType(),
                    title=T.StringType(),
                    quantity=T.IntegerType(),
                    price=MONEY,
                    discount_allocations=T.ArrayType(_struct(amount=MONEY)),
                )
            ),
        )
    ),
)
