"""Raw export files: columns bound by name per file, line numbers kept.

The report files and pages written below are made up for the tests.
"""

import datetime as dt
import json
import os
from decimal import Decimal

from mostrador.operators import orders
from mostrador.plans.refresh import load_report_files
from mostrador.sources.store import TableStore

AMZ_A = "amazon-order-id\torder-status\tsku\tpurchase-date\tquantity\titem-price\n" "o1\tShipped\tIPL-A\t2024-05-01T10:00:00Z\t2\t100.00\n"
AMZ_B = "sku\tquantity\titem-price\tpurchase-date\torder-status\tamazon-order-id\textra\n" "ipl-a \t1\t50.00\t2024-05-01T23:00:00-06:00\t Shipped\to2\tx\n\n"


def test_report_files_are_read_once(spark, scratch_dir):
    """Good lines and rejected files both come from the records in the store."""
    for name, text in (("a.txt", AMZ_A), ("bad.txt", "sku\tquantity\nIPL-A\t1\n")):  # made up for the test
        folder = f"{scratch_dir}/store_id=1/report_file={name}"
        os.makedirs(folder)
        with open(f"{folder}/part.txt", "w", encoding="utf-8") as fh:
            fh.write(text)
    spark.createDataFrame([("amzn", "IPL-A", "ipl_cl", 1)], "channel string, listing string, product string, pack_size int").write.parquet(f"{scratch_dir}-seed/listing_map.parquet")
    store = TableStore(spark, f"{scratch_dir}-store")
    load_report_files(spark, f"{scratch_dir}-seed", {"amzn": scratch_dir}, store)
    records = store.read("amzn_report_records")
    assert sorted((r.report_file, r.line_no) for r in records.collect()) == [("a.txt", 1), ("a.txt", 2), ("bad.txt", 1), ("bad.txt", 2)]
    assert [(r.report_file, r.missing_columns) for r in store.read("rejected_reports").collect()] == [("bad.txt", ["order-status", "purchase-date", "item-price"])]
