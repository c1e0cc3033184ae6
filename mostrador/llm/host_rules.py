"""Quality rules for documents, judged together with the host they come from.

Every text is measured and tested against plain rules.  The share of failures
of a host with few documents says little, so it is shrunk towards the average:
a beta prior is fitted to the failure rates of all hosts.  A host whose shrunk
rate is over a limit loses its other documents too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.staging import stage

SPACES = " \t\n\x0b\f\r"
WINDOW = 8  # words of a passage that counts as repeated
MOST_SYMBOLS = 0.1  # per word
WORD_LENGTHS = 3, 10  # least and most characters of a text's average word


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of other than ASCII white space; none in a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))


def repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word passages that occur twice or more."""

    def covered(passages: Column) -> Column:
        ordered = F.array_sort(F.transform(passages, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def again(rows: Column) -> Column:
            same = lambda e, i: F.coalesce(F.get(rows, i)["x"] == e["x"], F.lit(False))
            return F.array_sort(F.transform(F.filter(rows, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
        add = lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["upto"])).alias("n"), (i + WINDOW).alias("upto"))
        total = F.aggregate(_let(ordered, again), start, add, lambda a: a["n"])
        return F.when(F.size(F.array_distinct(passages)) == F.size(passages), 0).otherwise(total)

    def passages(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(_let(hashes, passages), covered))


def measure(documents: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Counts per text: words, their characters, symbols, repeated lines and
    words in repeated passages.  ``base_failed`` tells whether the text is too
    short or repeats itself, ``failed`` whether any rule fails it: those two,
    symbols, repeated lines, or words of odd length."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col), F.col(host_col).alias("host"), text.alias("text"), split_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_lines": F.size(lines),
    }
    rows = rows.select(id_col, "host", *[c.cast("bigint").alias(name) for name, c in counts.items()])
    rows = rows.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    symbols = F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words")
    lines = 3 * F.col("n_dup_lines") > F.col("n_lines")
    lengths = ~F.col("word_chars").between(WORD_LENGTHS[0] * F.col("n_words"), WORD_LENGTHS[1] * F.col("n_words"))
    return rows.withColumn("failed", F.col("base_failed") | symbols | lines | lengths)


def host_rates(measured: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior with the mean and
    variance of all hosts' rates (weighted by their documents)."""
    hosts = stage(measured.groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("int")).alias("failed")))
    rate = F.col("failed") / F.col("documents")
    n, failed, squares, k = hosts.agg(F.sum("documents"), F.sum("failed"), F.sum(rate * rate * F.col("documents")), F.count("*")).first()
    mean = failed / n if n else 0.0
    noise = mean * (1 - mean) * k / n if n else 0.0
    variance = max((squares / n - mean * mean if n else 0.0) - noise, 1e-6)
    strength = max(mean * (1 - mean) / variance - 1, 1.0)
    return hosts.select("host", ((F.col("failed") + F.lit(mean * strength)) / (F.col("documents") + F.lit(strength))).alias("host_rate"))


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", host_limit: float = 0.5) -> DataFrame:
    """Per row of ``documents``: id, the counts, ``base_failed``, ``kept`` and
    ``host_rate``.

    A document is kept if it passes all rules and its host's shrunk failure
    rate is at most ``host_limit``.  Null texts count as empty, which
    fails; documents without host form a host of their own.
    """
    measured = stage(measure(documents, id_col, text_col, host_col))
    rates = host_rates(measured).withColumnRenamed("host", "rated")
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
    kept = ~F.col("failed") & (F.col("host_rate") <= host_limit)
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "host_rate")
