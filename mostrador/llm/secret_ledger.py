"""Secrets in texts, each distinct text scanned once.

Texts are content-addressed: their SHA-256 names a blob.  A ledger keeps the
findings of every blob and rule version, so a later run scans only blobs that
are new, or all of them under new rules.  Findings are then joined back to
every path that holds the blob.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.llm.staging import discard, stage
from mostrador.sources.tables import read_parquet_or_empty


@dataclass(frozen=True)
class Rule:
    """A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_KEY = "[A-Za-z0-9+/=]"
#: A private key from its first line through its last.  If the last line is
#: missing, through its headers and base64 lines, the last of which may be short.
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----"
    "(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:\s*+(?:Proc-Type|DEK-Info): [^\n]*+)*+(?:(?:\s|\\[nr])*+{_KEY}{{16,}}+)*+(?:[ \t\r]*+\n[ \t]*+{_KEY}++(?=[ \t\r]*+(?:\n|\z)))?+)"
)

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
)
RULE_VERSION = 2
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
_LEDGER = f"blob string, rule_version int, spans {_SPANS}"


BLOCK = 128  # items of an array handled together, so that long arrays aren't copied for each item


def _blocks(items: Column) -> Column:
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda block: F.slice(items, block * BLOCK + 1, F.lit(BLOCK)))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an array of positive whole numbers."""

    def extend(state: Column, value: Column) -> Column:
        at = combine(state["at"], value)
        return F.struct(at.alias("at"), F.concat(state["all"], F.array(at)).alias("all"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["all"], lambda value: combine(state["at"], value))
        return F.struct(combine(state["at"], block["at"]).alias("at"), F.concat(state["all"], F.array(moved)).alias("all"))

    start = lambda kind: F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("all"))
    inside = F.transform(_blocks(values), lambda block: F.aggregate(block, start("array<int>"), extend))
    return F.flatten(F.aggregate(inside, start("array<array<int>>"), append, lambda state: state["all"]))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule as (start, rank, kind, end) in code points.  The text
    between matches gives their places."""
    size = lambda x: F.length(x)
    gaps = F.transform(F.split(text, rule.pattern, -1), size)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    matches = F.zip_with(F.transform(found, size), F.transform(held, size), lambda n, m: F.struct(n.alias("n"), m.alias("m")))
    steps = F.filter(F.zip_with(gaps, matches, lambda gap, x: F.struct(gap.alias("gap"), x["n"].alias("n"), x["m"].alias("m"))), lambda x: x["n"].isNotNull())

    def place(steps: Column) -> Column:
        ends = _once(F.transform(steps, lambda x: x["gap"] + x["n"]), lambda sizes: _running(sizes, lambda a, b: a + b))
        ended = F.zip_with(ends, steps, lambda end, x: F.struct(end.alias("end"), x["n"].alias("n"), x["m"].alias("m")))
        span = lambda x: F.struct((x["end"] - x["n"]).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), x["end"].alias("end"))
        return F.transform(F.filter(ended, lambda x: x["m"] >= rule.least), span)

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), _once(steps, place)).otherwise(F.array().cast(_SPANS))


def scan(documents: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, rule_version: int = RULE_VERSION) -> DataFrame:
    """Per row of ``documents``: the id, its ``blob`` and ``spans``, sorted by
    start and then by the order of the rules.

    ``ledger`` is the folder of the ledger; blobs it lacks under
    ``rule_version`` are scanned and appended.  A null text is an empty one.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    paths = stage(texts.select("path", "blob"))
    known = read_parquet_or_empty(spark, ledger, T.StructType.fromDDL(_LEDGER)).filter(F.col("rule_version") == rule_version)
    unseen = stage(paths.join(known.select("blob"), "blob", "left_anti").groupBy("blob").agg(F.min("path").alias("path")))
    once = texts.alias("t").join(unseen.alias("u"), F.expr("t.blob = u.blob and t.path <=> u.path")).select("t.blob", "t.text")
    spans = F.array_sort(F.concat(*[find_spans(F.col("text"), rule, rank) for rank, rule in enumerate(rules)]))
    once.select("blob", F.lit(rule_version).alias("rule_version"), spans.alias("spans")).write.mode("append").parquet(ledger)
    discard(unseen)
    known = spark.read.schema(_LEDGER).parquet(ledger).filter((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
    found = paths.join(known.select("blob", "spans").dropDuplicates(["blob"]), "blob", "left")
    return found.select(F.col("path").alias(id_col), "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced."""

    def cut(ends: Column) -> Column:
        """Text to keep before each mark, from the end of all earlier spans."""
        after = F.concat(F.array(F.lit(0)), ends)
        kept = F.zip_with(F.slice(after, F.lit(1), F.size(ends)), spans, lambda at, s: F.struct(at.alias("at"), s["start"].alias("start")))
        return F.filter(kept, lambda x: x["start"] >= x["at"])

    def join(block: Column) -> Column:
        first, last = block[0]["at"], F.element_at(block, -1)["start"]
        marked = lambda part: F.transform(block, lambda x: F.concat(F.substring(part, x["at"] - first + 1, x["start"] - x["at"]), F.lit(mark)))
        return _once(F.substring(text, first + 1, last - first), lambda part: F.array_join(marked(part), ""))

    def replace(ends: Column) -> Column:
        pieces = _once(cut(ends), lambda cuts: F.transform(_blocks(cuts), join))
        return F.concat(F.array_join(pieces, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    reached = _once(F.transform(spans, lambda s: s["end"]), lambda ends: _running(ends, F.greatest))
    return F.when(F.size(spans) == 0, text).otherwise(_once(reached, replace))
