"""Keep current order versions and daily figures up to date as pages land.

Landed pages of one marketplace are read as a file stream and flattened into
two kinds of entries: one per *version* of an order on a page, and one per kept
*line* and product of a version, classified and priced by the same expressions
as the batch loaders.  A streaming aggregation by order id collects an order's
entries, so Spark's own state store holds them and a batch reads and writes the
state of its own orders only, however long the history.  Orders are refetched
a few times at most, so the entries of one stay few.

Entries say in which batch they were first seen.  That tells which version was
current before the batch.  If another one is now, the lines of the old version
are taken off the daily figures and those of the new one added.

Each micro-batch (``foreachBatch``) sums these deltas per store, date and
market and adds them to the daily-figures tables, one table per month, so a
batch rewrites only the months its deltas touch.  Order summaries go to an
order log.  Every commit is numbered by the batch id: a batch replayed after a
failure finds its commits done, and the checkpoint resumes after the last
batch, so pages are neither lost nor counted twice.

Version ``v`` of the order log holds the orders of the last ``v & -v`` batches up
to ``v``, merged from the versions before it.  A reader thus needs no more than
one version per binary digit of the newest, and an order is rewritten as seldom.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators import orders
from mostrador.schemas import ML_ORDER_PAGE, MONEY, PRODUCTS, SHOPIFY_ORDER_PAGE
from mostrador.sources.store import TableStore

# Per source: the page's array of orders, its schema, and the order fields
# holding the status, the creation text and the lines.
PAGE_SOURCES = {
    "ml": ("results", ML_ORDER_PAGE, "status", "date_created", "order_items"),
    "shopify": ("orders", SHOPIFY_ORDER_PAGE, "financial_status", "created_at", "line_items"),
}

PLACE = "struct<fetched_at:timestamp,page_id:bigint,pos:int,seen:bigint>"
SUMMARY = "struct<store_id:bigint,status:string,created:string,line_count:int>"
LINE = "struct<item_no:int,part:int,store_id:bigint,date:date,mkp_name:string,product:string,units:bigint,amount:decimal(18,2)>"
ORDER_LOG = (
    "source string, order_id bigint, store_id bigint, fetched_at timestamp, status string, created string, "
    "line_count int, first_fetched_at timestamp, versions bigint, batch bigint"
)


def _seen() -> Column:
    """The time of the micro-batch, negated: of equal versions on a page that
    lands twice, the one seen first is the greatest."""
    return -F.unix_micros(F.current_timestamp())


def _entries(source: str, pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Versions and kept lines of all orders on the pages.  ``place`` orders the
    versions of an order."""
    field, _, status, created, items = PAGE_SOURCES[source]
    versions = pages.select("page_id", "store_id", "fetched_at", F.posexplode(field).alias("pos", "order"))
    versions = versions.withColumn("order_id", F.col("order.id")).filter("order_id is not null")
    flatten = orders.ml_lines_from_orders if source == "ml" else orders.shopify_lines_from_orders
    lines = flatten(versions, title_rules, ("fetched_at", "page_id", "pos")).filter(F.col("reason") == "kept")

    def entry(rows: DataFrame, summary: Column, line: Column) -> DataFrame:
        place = F.struct("fetched_at", "page_id", "pos", _seen())
        return rows.select(F.col("order_id").cast("bigint").alias("order_id"), place.cast(PLACE).alias("place"), summary.cast(SUMMARY).alias("summary"), line.cast(LINE).alias("line"))

    line_count = F.size(F.coalesce(F.col("order")[items], F.array()))
    summary = F.struct("store_id", F.col("order")[status], F.col("order")[created], line_count)
    line = F.struct("item_no", "part", "store_id", "date", "mkp_name", "product", "units", "amount")
    return entry(versions, summary, F.lit(None)).unionByName(entry(lines, F.lit(None), line))


def collect_orders(entries: DataFrame) -> DataFrame:
    """All entries of each order, and the time of the batch as ``seen``."""
    collected = entries.groupBy("order_id").agg(F.collect_set(F.struct("place", "summary", "line")).alias("entries"))
    return collected.select("order_id", "entries", _seen().alias("seen"))


def _newest(versions: Column) -> Column:
    return F.array_max(F.transform(versions, lambda e: F.struct(e["place"].alias("place"), e["summary"].alias("summary"))))


def order_changes(collected: DataFrame) -> DataFrame:
    """Per order of a batch: its ``versions``, the ``current`` one and
    ``deltas``, the lines to take off (sign -1) and to add (sign 1)."""
    versions = F.filter("entries", lambda e: e["summary"].isNotNull())
    found = collected.withColumn("versions", versions).withColumn("current", _newest(F.col("versions")))
    found = found.withColumn("before", _newest(F.filter("versions", lambda e: e["place"]["seen"] != F.col("seen"))))

    def signed(place: Column, sign: int) -> Column:
        lines = F.filter("entries", lambda e: e["line"].isNotNull() & e["place"].eqNullSafe(place))
        return F.transform(lines, lambda e: F.struct(F.lit(sign).alias("sign"), e["line"].alias("line")))

    old, new = F.col("before.place"), F.col("current.place")
    deltas = F.when(~old.eqNullSafe(new), F.concat(signed(old, -1), signed(new, 1)))
    return found.select("order_id", "versions", "current", deltas.alias("deltas"))


def _facts_name(source: str, month: str) -> str:
    return f"{source}_daily_facts__{month}"


def _order_log_name(source: str) -> str:
    return f"{source}_order_log"


def _wide_deltas(deltas: DataFrame) -> DataFrame:
    aggs = [F.sum(F.when(F.col("product") == p, F.col("units"))).alias(f"units_{p}") for p in PRODUCTS]
    aggs += [F.sum(F.when(F.col("product") == p, F.col("revenue"))).alias(f"revenue_{p}") for p in PRODUCTS]
    aggs.append(F.sum("lines").alias("lines"))
    return deltas.groupBy("store_id", "date", "mkp_name").agg(*aggs)


def _add(old: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Old figures plus deltas.  Keys without lines stay, so that a month whose
    last line goes still gets a new version; readers skip them."""
    both = delta if old is None else old.unionByName(delta)
    return both.groupBy("store_id", "date", "mkp_name").agg(
        *[F.coalesce(F.sum(f"units_{p}"), F.lit(0)).cast("long").alias(f"units_{p}") for p in PRODUCTS],
        *[F.coalesce(F.sum(f"revenue_{p}"), F.lit(0)).cast(MONEY).alias(f"revenue_{p}") for p in PRODUCTS],
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
    )


def _month() -> Column:
    """Month table of a row; lines whose date cannot be read have their own."""
    return F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated"))


def add_deltas(store: TableStore, source: str, deltas: DataFrame, version: int) -> None:
    """Add signed lines (``store_id, date, mkp_name, product, units, revenue,
    lines``) to the daily figures, once per ``version``."""
    wide = _wide_deltas(deltas).withColumn("__month", _month())
    prefix = _facts_name(source, "")
    months = [r["__month"] for r in wide.select("__month").distinct().collect()]
    todo = [m for m in months if version not in store.versions(prefix + m)]
    if not todo:
        return
    priors = []
    for m in todo:
        earlier = [v for v in store.versions(prefix + m) if v < version]
        if earlier:
            priors.append(store.version_path(prefix + m, earlier[-1]))
    delta = wide.filter(F.col("__month").isin(*todo)).drop("__month")
    old = store.spark.read.parquet(*priors) if priors else None
    merged = _add(old, delta).withColumn("__month", _month())
    store.commit_partitions(prefix, merged, "__month", version)


def _latest(log: DataFrame) -> DataFrame:
    rest = [c for c in log.columns if c != "order_id"]
    latest = log.groupBy("order_id").agg(F.max_by(F.struct(*rest), "batch").alias("__r"))
    return latest.select(*[F.col(c) if c == "order_id" else F.col(f"__r.{c}").alias(c) for c in log.columns])


def log_orders(store: TableStore, source: str, rows: DataFrame, version: int) -> None:
    """Commit a version of the order log: the orders of a batch and of the
    versions that it takes over."""
    log = _order_log_name(source)
    done = store.versions(log)
    if version in done:
        return
    span = version & -version
    taken = [store.version_path(log, v) for v in _runs(version - 1) if v > version - span and v in done]
    if taken:
        rows = _latest(rows.unionByName(store.spark.read.schema(ORDER_LOG).parquet(*taken)))
    store.commit(log, rows, version)


def _runs(version: int) -> list[int]:
    """The versions of an order log that together hold all batches up to one."""
    found = []
    while version > 0:
        found.append(version)
        version -= version & -version
    return found


def apply_batch(store: TableStore, source: str, collected: DataFrame, batch_id: int) -> None:
    """Commit one micro-batch of collected orders (idempotent per ``batch_id``)."""
    version = batch_id + 1
    changes = order_changes(collected).persist()
    try:
        deltas = changes.select(F.inline("deltas"))
        amounts = [(F.col("line.units") * F.col("sign")).alias("units"), (F.col("line.amount") * F.col("sign")).cast(MONEY).alias("revenue")]
        add_deltas(store, source, deltas.select("line.store_id", "line.date", "line.mkp_name", "line.product", *amounts, F.col("sign").alias("lines")), version)
        summary, pages = F.col("current.summary"), F.transform("versions", lambda e: e["place"]["page_id"])
        rows = changes.select(
            F.lit(source).alias("source"),
            "order_id",
            summary["store_id"].alias("store_id"),
            F.col("current.place.fetched_at").alias("fetched_at"),
            summary["status"].alias("status"),
            summary["created"].alias("created"),
            summary["line_count"].alias("line_count"),
            F.array_min(F.transform("versions", lambda e: e["place"]["fetched_at"])).alias("first_fetched_at"),
            F.size(F.array_distinct(pages)).cast("bigint").alias("versions"),
            F.lit(version).cast("bigint").alias("batch"),
        )
        log_orders(store, source, rows, version)
    finally:
        changes.unpersist()


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads a folder of landed files; a single file is read
    through a glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def input_identity(spark: SparkSession, *paths: str) -> str:
    """Short name of page inputs.  A folder is known by its path; a single
    file also by its length and time, so a replaced file is another input."""
    parts = []
    for path in paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
        parts.append([path.rstrip("/")] + ([status.getLen(), status.getModificationTime()] if status.isFile() else []))
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:16]


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """The state of all orders outgrows an executor's memory, so keep it in
    RocksDB where the session still uses the default provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_page_stream(
    spark: SparkSession,
    source: str,
    pages_path: str,
    title_rules: DataFrame,
    store: TableStore,
    max_files_per_trigger: int = 100,
) -> None:
    """Process every landed page file available now, then stop.  Run it
    again (or with another trigger) to pick up new files; progress and order
    state are kept in the stream's checkpoint inside the store folder."""
    _, schema, *_ = PAGE_SOURCES[source]
    pages = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(_stream_path(spark, pages_path))
    )
    _use_rocksdb_state(spark)
    step = collect_orders(_entries(source, pages, title_rules))
    query = (
        step.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: apply_batch(store, source, df, bid))
        .option("checkpointLocation", f"{store.root}/_streams/{source}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_order_table(store: TableStore, source: str) -> DataFrame:
    """Current version of every order seen by the stream of one source."""
    log = _order_log_name(source)
    done = store.versions(log)
    if not done:
        return store.spark.createDataFrame([], ORDER_LOG).drop("batch")
    return _latest(store.spark.read.schema(ORDER_LOG).parquet(*[store.version_path(log, v) for v in _runs(done[-1]) if v in done])).drop("batch")


def daily_facts_table(store: TableStore, source: str) -> DataFrame:
    """Daily units and revenue of one source in long form, all seven
    products per store, date and market with a kept line."""
    paths = store.latest_paths(prefix=f"{source}_daily_facts__")
    if not paths:
        return store.spark.createDataFrame([], "store_id bigint, date date, mkp_name string, product string, units bigint, revenue decimal(18,2)")
    return orders.wide_to_facts(store.spark.read.parquet(*paths).filter("lines > 0").drop("lines"))
