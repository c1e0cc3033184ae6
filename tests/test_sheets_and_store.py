"""Uploaded sheets and the versioned table store.

The sheet lines below, including the malformed ones, are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from mostrador.sources.store import TableStore

SCHEMA = "upload_id bigint, store_id bigint, kind string, line_no int, header string, line string"
BANK_HEADER = " date , bbva , brg , mp , mp_liberar , shop , lvp , coppel "


def test_store_versions_and_idempotent_commit(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.read("t") is None
    assert store.commit("t", spark.range(3)) == 1
    assert store.commit("t", spark.range(5)) == 2
    assert store.read("t").count() == 5
    assert store.commit("t", spark.range(7), version=2) == 2
    assert store.read("t").count() == 5
    assert store.read_version("t", 1).count() == 3


def test_table_scan_of_missing_tables_is_empty_with_declared_columns(spark, scratch_dir):
    from mostrador.schemas import STORED_TABLES
    from mostrador.sources.tables import table_scan

    for name, (schema, key) in STORED_TABLES.items():
        df = table_scan(spark, scratch_dir, name)
        assert df.count() == 0
        assert df.columns == [f.name for f in schema.fields]
        assert all(df.schema[k].dataType == schema[k].dataType for k in key)


def test_table_scan_orders_by_key_and_widens(spark):
    from tests.conftest import data_folder
    from mostrador.sources.tables import table_scan

    df = table_scan(spark, data_folder("sf0.001"), "bank_snapshots")
    rows = [(r.store_id, r.date) for r in df.collect()]
    assert rows == sorted(rows)
    assert str(df.schema["bbva"].dataType) == "DecimalType(18,2)"
