"""Order-line rules on small hand-built rows.

All order rows, titles, SKUs and report lines below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from mostrador.operators import orders
from mostrador.schemas import ML_ORDER_PAGE, SHOPIFY_ORDER_PAGE

RULES_SCHEMA = (
    "source string, priority int, all_of array<string>, none_of array<string>, products array<string>, "
    "fold_accents boolean, fixed_prices array<struct<product:string, unit_price:decimal(18,2)>>"
)
KIT_FIXED = [("agua_de_rosas", Decimal("175.00")), ("exfoliante", Decimal("264.00"))]


@pytest.fixture(scope="module")
def rules(spark):
    rows = [
        ("ml", 1, ["repuesto"], [], ["repuestos"], False, None),
        ("ml", 2, ["eléctrica"], [], ["rasuradora"], False, None),
        ("ml", 3, ["ipl pro"], [], ["ipl_pro"], False, None),
        ("ml", 4, ["depiladora profesional"], [], ["ipl_cl"], False, None),
        ("ml", 5, ["luz pulsada"], [], ["ipl_cl"], False, None),
        ("shopify", 1, ["kit pro", "depilacion permanente"], [], ["ipl_pro", "exfoliante", "agua_de_rosas"], True, KIT_FIXED),
        ("shopify", 2, ["repuesto"], [], ["repuestos"], True, None),
        ("shopify", 3, ["cartucho"], [], ["repuestos"], True, None),
        ("shopify", 4, ["depiladora"], ["pro"], ["ipl_cl"], True, None),
    ]
    return spark.createDataFrame(rows, RULES_SCHEMA)


@pytest.fixture(scope="module")
def listing_map(spark):
    return spark.createDataFrame(
        [("amzn", "2PACKEXFOLIANTE", "exfoliante", 2), ("lvp", "Depiladora Lumina", "ipl_cl", 1), ("lvp", "Depiladora Lumina Pro", "ipl_pro", 1)],
        "channel string, listing string, product string, pack_size int",
    )


def _facts(df):
    return {(r.date, r.product): (r.units, r.revenue) for r in df.collect() if r.units or r.revenue}


def test_amazon_pack_and_status(spark, listing_map):
    report = spark.createDataFrame(
        [
            (1, "f.txt", 1, "o1", "Shipped", " 2packexfoliante ", "2024-04-16T03:30:00Z", "3", "900"),
            (1, "f.txt", 2, "o2", "shipped", "2PACKEXFOLIANTE", "2024-04-16T03:30:00Z", "1", "100"),
            (1, "f.txt", 3, "o3", " Shipped", "UNKNOWN", "2024-04-16T03:30:00Z", "1", "100"),
            (1, "f.txt", 4, "o4", "Shipped", "2PACKEXFOLIANTE", "2024-04-16T03:30:00Z", "uno", "1,299.00"),
        ],
        "store_id bigint, report_file string, line_no int, amazon_order_id string, order_status string, sku string, "
        "purchase_date string, quantity string, item_price string",
    )
    facts = orders.amazon_by_day(report, listing_map)
    got = _facts(facts)
    assert got == {(dt.date(2024, 4, 16), "exfoliante"): (6, Decimal("900.00"))}
    assert facts.count() == 7
    reasons = {r.line_no: r.reason for r in orders.amazon_lines(report, listing_map).collect()}
    assert reasons == {1: "kept", 2: "status", 3: "unknown_listing", 4: "kept"}


def test_liverpool_status_names_and_dates(spark, listing_map):
    report = spark.createDataFrame(
        [
            (1, "a.csv", 1, "Fecha", "05/04/2025", "p1", None, "Depiladora Lumina ", "1", "$100.00"),
            (1, "a.csv", 2, "Fecha", "5/4/25 14:30", "p2", "Entregado", "Depiladora Lumina Pro", "2", "200.50"),
            (1, "a.csv", 3, "Fecha", "2025-04-05", "p3", " Cancelado", "Depiladora Lumina", "1", "10"),
            (1, "a.csv", 4, "Fecha", "31/02/2025", "p4", "Entregado", "Depiladora Lumina", "1", "10"),
            (1, "a.csv", 5, "Fecha", "2025-04-05", "p5", "Entregado", "depiladora lumina", "1", "10"),
            (1, "a.csv", 6, "Fecha", "2025-04-05", "p6", "cancelado", "Depiladora Lumina Pro Max", "1", "10"),
        ],
        "store_id bigint, report_file string, line_no int, date_header string, fecha string, numero_de_pedido string, "
        "estado string, nombre_del_producto string, cantidad string, subtotal_seller string",
    )
    daily, quarantine = orders.liverpool_by_day(report, listing_map)
    assert _facts(daily) == {
        (dt.date(2025, 4, 5), "ipl_cl"): (1, Decimal("0.00")),
        (dt.date(2025, 4, 5), "ipl_pro"): (2, Decimal("200.50")),
    }
    assert [(r.report_file, r.line_no) for r in quarantine.collect()] == [("a.csv", 4)]


def _ml_pages(spark, orders_rows):
    return spark.createDataFrame(orders_rows, ML_ORDER_PAGE)


def test_ml_titles_prices_and_versions(spark, rules):
    t0 = dt.datetime(2024, 1, 5, 12, 0)
    def item(title, qty, unit, full):
        return Row(item=Row(id="i", title=title), quantity=qty, unit_price=unit, full_unit_price=full)

    pages = [
        Row(page_id=1, store_id=7, fetched_at=t0, paging=Row(total=1, offset=0, limit=50), results=[
            Row(id=10, status="paid", date_created="2024-01-03T10:00:00-04:00", paid_amount=Decimal("500"),
                order_items=[item("Depiladora eléctrica luz pulsada", 1, None, None), item("Depiladora electrica luz pulsada", 1, None, None)]),
            Row(id=11, status="paid", date_created="2024-01-03T10:00:00-04:00", paid_amount=Decimal("0"),
                order_items=[item("Cartucho IPL Pro", 1, Decimal("10"), None)]),
        ]),
        Row(page_id=2, store_id=7, fetched_at=t0 + dt.timedelta(days=1), paging=Row(total=1, offset=0, limit=50), results=[
            Row(id=12, status="paid", date_created="2024-01-04T10:00:00Z", paid_amount=Decimal("90"),
                order_items=[item("Depiladora Profesional", 2, None, Decimal("40")), item("Cartucho IPL Pro", None, Decimal("5"), None)]),
        ]),
        Row(page_id=3, store_id=7, fetched_at=t0 + dt.timedelta(days=2), paging=Row(total=1, offset=0, limit=50), results=[
            Row(id=11, status="paid", date_created="2024-01-03T10:00:00-04:00", paid_amount=Decimal("30"),
                order_items=[item("Cartucho IPL Pro", 3, Decimal("10"), None)]),
        ]),
    ]
    got = _facts(orders.ml_by_day(_ml_pages(spark, pages), rules))
    assert got == {
        (dt.date(2024, 1, 3), "rasuradora"): (1, Decimal("500.00")),
        (dt.date(2024, 1, 3), "ipl_cl"): (1, Decimal("500.00")),
        (dt.date(2024, 1, 3), "ipl_pro"): (3, Decimal("30.00")),
        (dt.date(2024, 1, 4), "ipl_cl"): (2, Decimal("80.00")),
    }


def _shopify(spark, line_items, status="paid", created="2024-04-16T03:30:00Z"):
    page = Row(page_id=1, store_id=3, fetched_at=dt.datetime(2024, 4, 17), orders=[
        Row(id=99, created_at=created, financial_status=status, line_items=line_items)
    ])
    return spark.createDataFrame([page], SHOPIFY_ORDER_PAGE)


def _li(name, title, qty, price, discounts):
    return Row(name=name, title=title, quantity=qty, price=price,
               discount_allocations=[Row(amount=d) for d in discounts] if discounts is not None else None)


def test_shopify_kit_split_discounts_and_zone(spark, rules):
    pages = _shopify(spark, [
        _li("Kit Pro Depilación Permanente", None, 2, Decimal("2000"), [Decimal("100")]),
        _li("", "Cartucho IPL Pro", 1, Decimal("100"), [Decimal("80"), Decimal("40")]),
        _li(None, "Depiladora Profesional", 1, Decimal("50"), None),
    ])
    lines = {(r.product, r.amount, r.quantity) for r in orders.shopify_order_lines(pages, rules).collect()}
    assert lines == {
        ("ipl_pro", Decimal("3022.00"), 2),
        ("exfoliante", Decimal("528.00"), 2),
        ("agua_de_rosas", Decimal("350.00"), 2),
        ("repuestos", Decimal("0.00"), 1),
    }
    dates = {r.date for r in orders.shopify_order_lines(pages, rules).collect()}
    assert dates == {dt.date(2024, 4, 15)}


def test_shopify_kit_below_accessory_prices(spark, rules):
    pages = _shopify(spark, [_li("Kit Pro Depilación Permanente", None, 1, Decimal("400"), [])])
    got = {r.product: r.amount for r in orders.shopify_order_lines(pages, rules).collect()}
    assert got == {"ipl_pro": Decimal("0.00"), "exfoliante": Decimal("264.00"), "agua_de_rosas": Decimal("175.00")}


@pytest.mark.parametrize("status,created", [("refunded", "2024-04-16T03:30:00Z"), ("paid", ""), ("paid", None), (None, "2024-04-16T03:30:00Z")])
def test_shopify_dropped_orders(spark, rules, status, created):
    pages = _shopify(spark, [_li("Cartucho", None, 1, Decimal("10"), [])], status=status, created=created)
    assert orders.shopify_order_lines(pages, rules).count() == 0
