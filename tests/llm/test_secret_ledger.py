"""Secrets against plain Python, and what jobs remember between runs.  All
credentials are random and made up for the tests."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from mostrador.llm import jobs, secret_ledger, slot_sharding
from mostrador.sources.store import TableStore

PATTERNS = {
    "assign": re.compile(r"""([Pp]assword|(?i:passwd|secret|token|api_?key|password))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def invented_text(draw, size):
    hexes = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    makers = [
        lambda: f"{draw.choice(['password', 'Token', 'API_KEY', 'secret'])}{draw.choice([': ', '=', ' = ', '"'])}{hexes(draw.choice([5, 9, 40]))}",
        lambda: "AKIA" + "".join(draw.choices("ABCXYZ0189", k=draw.choice([8, 12, 16]))),
        lambda: hexes(draw.choice([31, 32, 64])),
        lambda: draw.choice(["plain", "été", "😀", "\n", "AKIA", "secret", ""]),
    ]
    return draw.choice([" ", "", "\t"]).join(draw.choice(makers)() for _ in range(size))


def expected_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text or ""):
            held = match.group(2 if kind == "assign" else 0)
            if len(held) >= LEAST[kind]:
                found.append((match.start(), rank, kind, match.end()))
    return sorted(found)


def hidden(text, spans):
    out, at = "", 0
    for start, _, _, end in spans:
        if start >= at:
            out += text[at:start] + "[SECRET]"
        at = max(at, end)
    return out + text[at:]


def test_spans_and_hidden_texts_equal_plain_python(spark, scratch_dir):
    draw = random.Random(11)
    texts = [None, "", " "] + [invented_text(draw, draw.choice([1, 3, 30, 900])) for _ in range(60)]
    texts += texts[3:6]
    rows = spark.createDataFrame([*enumerate(texts), (None, texts[5])], "doc_id bigint, text string")
    scanned = secret_ledger.scan(rows, f"{scratch_dir}/ledger")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in scanned.collect()}
    assert got == {i: expected_spans(text) for i, text in enumerate(texts)} | {None: expected_spans(texts[5])}
    cleaned = rows.join(scanned, "doc_id").select("doc_id", secret_ledger.redact(F.col("text"), F.col("spans")).alias("text"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: text and hidden(text, got[i]) for i, text in enumerate(texts)}


def test_many_secrets_in_one_text_take_time_in_proportion(spark, scratch_dir):
    seconds = []
    for n in (1_000, 8_000, 32_000):
        rows = spark.createDataFrame([(1, "token=abcdefgh1 and\n" * n)], "doc_id bigint, text string")
        began = time.monotonic()
        found = rows.join(secret_ledger.scan(rows, f"{scratch_dir}/{n}"), "doc_id")
        size = found.select(F.size("spans"), F.length(secret_ledger.redact(F.col("text"), F.col("spans")))).first()
        seconds.append(time.monotonic() - began)
        assert tuple(size) == (n, n * len("[SECRET] and\n"))
    assert seconds[2] < 8 * seconds[1] + 5


def test_ledger_and_slot_map_last_from_run_to_run(spark, scratch_dir):
    draw = random.Random(12)
    rows = [(i, invented_text(draw, 1 + i % 50)) for i in range(300)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    store = jobs.lasting_store(spark, scratch_dir)
    results = []
    for _ in range(2):
        secrets, shards = jobs.document_secrets(spark, scratch_dir), jobs.document_shards(spark, scratch_dir)
        results.append((sorted(map(tuple, secrets.collect())), sorted(map(tuple, shards.select("doc_id", "shard", "slot").collect()))))
        ledger = spark.read.parquet(f"{store.root}/secret_ledger")
        assert ledger.count() == ledger.select("blob").distinct().count() == len({text for _, text in rows})
        assert store.versions(slot_sharding.MAP_TABLE) == [1]
    assert results[0] == results[1]


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_slots_settle(shards):
    draw = random.Random(shards)
    sizes = {slot: int(draw.paretovariate(0.8) * 100) for slot in range(500)}
    settled = slot_sharding.rebalance(sizes, shards)
    assert slot_sharding.rebalance(sizes, shards, settled) == settled
    grown = slot_sharding.rebalance(sizes, shards + 1, settled)
    assert slot_sharding.rebalance(sizes, shards + 1, grown) == grown


def test_no_documents_give_no_rows(spark, scratch_dir):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert secret_ledger.scan(nothing, f"{scratch_dir}/ledger").count() == 0
    assert slot_sharding.shard(nothing, TableStore(spark, f"{scratch_dir}/map"), 24).count() == 0
