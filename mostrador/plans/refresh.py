"""Loading marketplace figures into the stored daily tables.

Each job computes its batch once, writes it to the table store (which cuts
the lineage and lets both tables reuse it), merges it into ``daily_units``
and ``daily_revenue`` and commits each table as a new version.  A merge reads
and writes only the months that its batch has rows in.  Stored tables are read
from the store when it has them, otherwise from the seed folder the store was
created for.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators import kpis, merge, orders
from mostrador.operators.totals import row_total
from mostrador.schemas import MONEY, PRODUCTS, STORED_TABLES
from mostrador.sources.files import reports_from_lines, source_report_lines
from mostrador.sources.store import TableStore, in_months, months_in
from mostrador.sources.tables import Tables, parquet_exists, read_stored, table_path

SOURCES = ("amzn", "lvp", "ml", "shopify")
DAILY_KEY = ["store_id", "date", "mkp_name"]
DAILY_TABLES = ("daily_units", "daily_revenue")
SHEET_TABLES = {"units": "daily_units", "sales": "daily_revenue", "expenses": "expense_entries", "banks": "bank_snapshots"}
SUMMARY_SCHEMA = "source string, table_name string, rows bigint, inserted bigint, updated bigint"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables: the cluster's
    ``spark.checkpoint.dir`` when it names one, else the warehouse folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """A table store in a fresh folder under ``root`` (default: the shared
    folder of the session), so one run never touches another's tables."""
    base = (root or shared_root(spark)).rstrip("/")
    return TableStore(spark, f"{base}/mostrador-runs/{uuid.uuid4().hex}")


def current_table(store: TableStore, spark: SparkSession, folder: str, name: str) -> DataFrame:
    if store.exists(name):
        schema, _ = STORED_TABLES[name]
        df = store.read(name)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return read_stored(spark, folder, name)


def merge_months(spark: SparkSession, folder: str, store: TableStore, name: str, batch: DataFrame, merged) -> None:
    """Commit a stored table with the months of ``batch`` replaced by
    ``merged(stored rows of those months)``."""
    months = months_in(batch)
    if not months and store.exists(name):
        return
    base = None if store.exists(name) or not parquet_exists(spark, table_path(folder, name)) else table_path(folder, name)
    store.replace_months(name, merged(stored_months(store, spark, folder, name, months)), months, base)
    if name in DAILY_TABLES and store.exists(f"weekly_{name}"):
        _refresh_weeks(spark, folder, store, name, months)


def _shifted(month: str, by: int) -> str:
    year, number = divmod(12 * int(month[:4]) + int(month[5:]) - 1 + by, 12)
    return f"{year:04d}-{number + 1:02d}"


def _refresh_weeks(spark: SparkSession, folder: str, store: TableStore, name: str, months: list[str]) -> None:
    """Bring the weekly summary up to date with the changed months of its daily
    table.  A month's last days can belong to a week that ends in the next."""
    ends = sorted({_shifted(month, by) for month in months for by in (0, 1)})
    days = sorted({_shifted(month, by) for month in ends for by in (-1, 0)})
    weeks = kpis.weekly_summary(stored_months(store, spark, folder, name, days))
    store.replace_months(f"weekly_{name}", in_months(weeks, ends), ends)


def weekly_table(spark: SparkSession, folder: str, store: TableStore, name: str) -> DataFrame:
    """The weekly summary of a daily table, kept in the store.  It is made from
    the whole table once; from then on, each merge renews the weeks it touches."""
    if not store.exists(f"weekly_{name}"):
        store.commit(f"weekly_{name}", kpis.weekly_summary(current_table(store, spark, folder, name)))
    return store.read(f"weekly_{name}")


def stored_months(store: TableStore, spark: SparkSession, folder: str, name: str, months: list[str]) -> DataFrame:
    """The current rows of a stored table in the given months."""
    rows = store.read_months(name, months) if store.exists(name) else None
    if rows is None:
        return in_months(current_table(store, spark, folder, name), months)
    schema, _ = STORED_TABLES[name]
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def source_lines(tables: Tables, source: str) -> DataFrame:
    """Annotated order lines of one marketplace."""
    if source == "amzn":
        return orders.amazon_lines(tables.amazon_report, tables.listing_map)
    if source == "lvp":
        return orders.liverpool_lines(tables.liverpool_report, tables.listing_map)
    if source == "ml":
        return orders.ml_lines(tables.ml_order_pages, tables.title_rules)
    if source == "shopify":
        return orders.shopify_lines(tables.shopify_order_pages, tables.title_rules)
    raise ValueError(f"unknown source {source!r}")


def _wide_for(tables: Tables, source: str, window: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Daily figures of one source in wide form, optionally for a window of
    business dates."""
    wide = orders.daily_wide(source_lines(tables, source))
    if window is not None:
        wide = wide.filter(F.col("date").between(F.lit(window[0]), F.lit(window[1])))
    return wide.withColumn("source", F.lit(source))


def merge_daily(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    sources: tuple[str, ...] = SOURCES,
    window: tuple[dt.date, dt.date] | None = None,
    batch_name: str = "daily_batch",
) -> tuple[DataFrame, DataFrame]:
    """Merge the daily figures of ``sources`` into both stored daily tables;
    returns what :func:`merge_wide` does."""
    tables = Tables(spark, folder)
    wide = None
    for s in sources:
        part = _wide_for(tables, s, window)
        wide = part if wide is None else wide.unionByName(part)
    return merge_wide(spark, folder, store, wide, batch_name)


def merge_wide(spark: SparkSession, folder: str, store: TableStore, wide: DataFrame, batch_name: str = "daily_batch") -> tuple[DataFrame, DataFrame]:
    """Merge daily figures in wide form into both stored daily tables.

    Returns ``(batch, summary)``: the written batch (with a ``source`` column)
    and one row per ``(source, table_name)`` with rows, inserted and updated
    batch keys.  Sources write disjoint markets, so one merge of all of them
    equals merging them one after another.
    """
    store.commit(batch_name, wide)
    batch = store.read(batch_name)
    months = months_in(batch)
    targets = {name: stored_months(store, spark, folder, name, months) for name in DAILY_TABLES}
    present = None
    for name, target in targets.items():
        part = target.select(*DAILY_KEY).withColumn("table_name", F.lit(name))
        present = part if present is None else present.unionByName(part)
    # Both tables are counted in one job, before either is replaced.
    keys = batch.select("source", *DAILY_KEY).withColumn(
        "table_name", F.explode(F.array(*[F.lit(n) for n in DAILY_TABLES]))
    )
    counts = merge.key_counts(keys, present, [*DAILY_KEY, "table_name"], ["source", "table_name"])
    rows = [tuple(r) for r in counts.select("source", "table_name", "rows", "inserted", "updated").collect()]
    for name in DAILY_TABLES:
        layout = merge.units_batch(batch) if name == "daily_units" else merge.revenue_batch(batch)
        merge_months(spark, folder, store, name, batch, lambda stored: merge.upsert(stored, layout, DAILY_KEY))
    return batch, spark.createDataFrame(rows, SUMMARY_SCHEMA)


def upsert_daily_facts(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Merge the daily figures of all four marketplaces into both stored
    tables; returns the merged ``daily_units``."""
    store = store or run_store(spark)
    merge_daily(spark, folder, store)
    return store.read("daily_units")


def single_count_reports(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the daily figures of report files that overlap, counting a sale in
    several files once, and merge them into both stored tables.  Returns the daily
    figures and what plain loading of every file would count beyond them."""
    store, tables = store or run_store(spark), Tables(spark, folder)
    sale = lambda *columns: F.struct(*columns).alias("sale")
    amazon = tables.amazon_report.select("*", sale("amazon_order_id", "sku", "purchase_date", "quantity", "item_price"))
    liverpool = tables.liverpool_report.select("*", sale("numero_de_pedido", "nombre_del_producto", "fecha", "cantidad", "subtotal_seller"))
    both = None
    for source, lines in (("amzn", orders.amazon_lines(amazon, tables.listing_map, ("sale",))), ("lvp", orders.liverpool_lines(liverpool, tables.listing_map, ("sale",)))):
        part = orders.daily_wide(orders.lines_counted_once(lines, "sale"), ("counted",)).withColumn("source", F.lit(source))
        both = part if both is None else both.unionByName(part)
    store.commit("counted_reports", both)
    both = store.read("counted_reports")
    batch, _ = merge_wide(spark, folder, store, both.filter("counted = 'once'").drop("counted"), "single_count_batch")
    once, each = orders.wide_to_facts(batch).alias("once"), orders.wide_to_facts(both.filter("counted = 'each'")).alias("each")
    same = [F.col(f"once.{c}").eqNullSafe(F.col(f"each.{c}")) for c in (*DAILY_KEY, "product")]
    return once.join(each, same).select(
        "once.*", (F.col("each.units") - F.col("once.units")).alias("extra_units"), (F.col("each.revenue") - F.col("once.revenue")).cast(MONEY).alias("extra_revenue")
    )


def load_summary(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Load every marketplace into both stored tables and report rows,
    inserted and updated keys per source and table."""
    store = store or run_store(spark)
    _, summary = merge_daily(spark, folder, store)
    return summary


def load_report_files(spark: SparkSession, folder: str, landing: dict[str, str], store: TableStore | None = None) -> DataFrame:
    """Load report files into both stored daily tables.

    ``landing`` names the landing folder of ``'amzn'``, ``'lvp'`` or both.
    Returns one row per source, store and report: its lines, how many reach the
    daily figures, how many have an unreadable date, and the units and revenue it
    adds.  Rejected files and lines with unreadable dates are kept in the store
    as ``rejected_reports`` and ``rejected_report_lines``.
    """
    store, tables = store or run_store(spark), Tables(spark, folder)
    wide = added = rejected = None
    join = lambda x, y: y if x is None else x.unionByName(y)
    for source, path in landing.items():
        # Written once, as opening many small files takes longer than reading them.
        store.commit(f"{source}_report_records", source_report_lines(spark, source, path))
        read, bad = reports_from_lines(store.read(f"{source}_report_records"), source)
        store.commit(f"{source}_report", read)
        read = store.read(f"{source}_report")
        lines = (orders.amazon_lines if source == "amzn" else orders.liverpool_lines)(read, tables.listing_map)
        kept = F.col("reason") == "kept"
        added = join(added, lines.groupBy(F.lit(source).alias("source"), "store_id", "report_file").agg(
            F.count("*").alias("lines"),
            F.count_if(kept).alias("kept_lines"),
            F.count_if(F.col("reason") == "bad_date").alias("bad_dates"),
            F.coalesce(F.sum(F.when(kept, F.col("units"))), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum(F.when(kept, F.col("amount"))), F.lit(0)).cast(MONEY).alias("revenue"),
        ))
        wide = join(wide, orders.daily_wide(lines).withColumn("source", F.lit(source)))
        rejected = join(rejected, bad.withColumn("source", F.lit(source)))
        if source == "lvp":
            store.commit("rejected_report_lines", lines.filter("reason = 'bad_date'").select("store_id", "report_file", "line_no", "fecha", "reason"))
    store.commit("rejected_reports", rejected)
    merge_wide(spark, folder, store, wide, "report_batch")
    return added


def refresh_window(weeks: int, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The ``7 * weeks`` business dates ending the day before ``as_of``."""
    if weeks < 1:
        raise ValueError("weeks must be at least 1")
    return as_of - dt.timedelta(days=7 * weeks), as_of - dt.timedelta(days=1)


def trailing_refresh(
    spark: SparkSession,
    folder: str,
    weeks: int = 4,
    as_of: dt.date = dt.date(2026, 7, 1),
    store: TableStore | None = None,
    sources: tuple[str, ...] = ("ml", "shopify"),
) -> DataFrame:
    """Recompute the last ``weeks`` weeks of page-based sources (filtered on
    the business date) and merge them into both stored tables; returns the
    recomputed daily figures in long form."""
    window = refresh_window(weeks, as_of)
    store = store or run_store(spark)
    batch, _ = merge_daily(spark, folder, store, sources, window)
    return orders.wide_to_facts(batch.drop("source"))


def refresh_date_range(
    spark: SparkSession,
    folder: str,
    start: dt.date,
    end: dt.date,
    store: TableStore | None = None,
    sources: tuple[str, ...] = ("ml", "shopify"),
) -> DataFrame:
    """Recompute page-based sources for an inclusive range of business dates,
    merge them into both stored tables and list, per table and key, whether it
    was inserted or updated and its total before and after."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    store = store or run_store(spark)
    before = {name: current_table(store, spark, folder, name) for name in DAILY_TABLES}
    batch, _ = merge_daily(spark, folder, store, sources, (start, end))
    out = None
    for name, layout in zip(DAILY_TABLES, (merge.units_batch, merge.revenue_batch)):
        total = row_total(PRODUCTS).cast(MONEY)
        old = before[name].select(*DAILY_KEY, total.alias("before_total"))
        new = layout(batch).select(*DAILY_KEY, total.alias("after_total"))
        outcome = F.when(F.col("before_total").isNull(), "inserted").otherwise("updated")
        part = new.join(old, DAILY_KEY, "left").select(F.lit(name).alias("table_name"), *DAILY_KEY, outcome.alias("outcome"), "before_total", "after_total")
        out = part if out is None else out.unionByName(part)
    return out


def refresh_report(
    spark: SparkSession,
    folder: str,
    weeks: int = 4,
    as_of: dt.date = dt.date(2026, 7, 1),
    store: TableStore | None = None,
    sources: tuple[str, ...] = ("ml", "shopify"),
) -> DataFrame:
    """Refresh several sources one after another; a failing source is
    reported and does not stop the others."""
    start, end = refresh_window(weeks, as_of)
    store = store or run_store(spark)
    rows = []
    for s in sources:
        try:
            _, summary = merge_daily(spark, folder, store, (s,), (start, end), batch_name=f"daily_batch_{s}")
            got = {r["table_name"]: r for r in summary.collect()}
            for name in DAILY_TABLES:
                r = got.get(name)
                rows.append((s, name, "ok", start, end, r["rows"] if r else 0, r["inserted"] if r else 0, r["updated"] if r else 0, None))
        except Exception as err:  # a source's failure is reported, not raised
            for name in DAILY_TABLES:
                rows.append((s, name, "error", start, end, None, None, None, str(err)))
    return spark.createDataFrame(
        rows,
        "source string, table_name string, status string, start_date date, end_date date, "
        "rows bigint, inserted bigint, updated bigint, error string",
    )


def upsert_sheet_table(spark: SparkSession, folder: str, kind: str, store: TableStore | None = None) -> DataFrame:
    """Merge accepted sheets of one kind into their stored table."""
    from mostrador.sources.sheets import load_sheets

    if kind not in SHEET_TABLES:
        raise ValueError(f"no stored table merges {kind!r} sheets")
    store = store or run_store(spark)
    accepted, _ = load_sheets(Tables(spark, folder).sheet_uploads, kind)
    store.commit(f"accepted_{kind}", accepted)
    accepted = store.read(f"accepted_{kind}")
    name = SHEET_TABLES[kind]

    def merged(stored: DataFrame) -> DataFrame:
        if kind == "expenses":
            return merge.upsert_expenses(stored, accepted)
        if kind == "banks":
            return merge.upsert_banks(stored, accepted)
        batch = merge.sheet_batch(accepted, DAILY_KEY, PRODUCTS)
        return merge.upsert(stored, batch.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields]), DAILY_KEY)

    merge_months(spark, folder, store, name, accepted, merged)
    return store.read(name)


def upsert_ad_spend_entries(
    spark: SparkSession, folder: str, entries: DataFrame, store: TableStore | None = None
) -> DataFrame:
    """Merge weekly ad spend entries into stored ad spend by store and date;
    channels an entry omits become 0.  Returns the committed table."""
    store = store or run_store(spark)
    merge_months(spark, folder, store, "ad_spend", entries, lambda stored: merge.upsert_ad_spend(stored, entries))
    return store.read("ad_spend")


def load_everything(spark: SparkSession, folder: str, store: TableStore) -> None:
    """Bring all five stored tables up to date: marketplace exports first, then
    accepted sheets, which replace an export's row, and ad spend entries.
    Rejected sheets and report lines with unreadable dates are written beside
    them."""
    from mostrador.sources.sheets import load_sheets

    tables = Tables(spark, folder)
    merge_daily(spark, folder, store)
    rejected = None
    for kind in SHEET_TABLES:
        upsert_sheet_table(spark, folder, kind, store)
        part = load_sheets(tables.sheet_uploads, kind)[1]
        rejected = part if rejected is None else rejected.unionByName(part)
    upsert_ad_spend_entries(spark, folder, tables.ad_spend_entries, store)
    store.commit("rejected_sheets", rejected)
    store.commit("rejected_lines", orders.liverpool_by_day(tables.liverpool_report, tables.listing_map)[1])
