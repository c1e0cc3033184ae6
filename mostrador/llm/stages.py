"""Steps that turn raw documents into training sequences.

Each takes ``(spark, docs, folder)``; all but the last return documents with
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm import mixing, packing, quality_model, secret_ledger, shingle_join
from mostrador.llm.jobs import GOOD_LABELS, tokenizer_file
from mostrador.llm.staging import small, stage
from mostrador.plans.refresh import run_store

ROW = "__row"

def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row: ``doc_id`` where no two share
    one, else a new number, written once so that it stays."""
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if rows == ids and docs.schema["doc_id"].dataType.typeName() in ("integer", "long"):
        return docs.withColumn(ROW, F.col("doc_id").cast("bigint"))
    return stage(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return docs.join(small(stage(rows.select(ROW))), ROW, "left_anti").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Each row is judged on
    its own, also where an id is repeated or missing."""
    docs = _numbered(docs)
    labels = docs.select(ROW, "doc_id").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    return _without(docs, quality_model.classify(docs, labels, GOOD_LABELS, id_col=ROW).filter("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, whatever their
    ids."""
    docs = _numbered(docs)
    return _without(docs, shingle_join.near_duplicates(docs, id_col=ROW).filter(F.col(ROW) != F.col("component_id")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    found = secret_ledger.scan(docs, f"{run_store(spark).root}/secret_ledger").filter(F.size("spans") > 0)
    found = found.select("blob", "spans").dropDuplicates(["blob"])
    rows = docs.alias("d").join(found.alias("f"), F.sha2("d.text", 256) == F.col("f.blob"), "left")
    text = F.when(F.col("f.spans").isNull(), F.col("d.text")).otherwise(secret_ledger.redact(F.col("d.text"), F.col("f.spans")))
    return _recounted(rows.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in mixed order, each as often as its source's share asks."""
    return _recounted(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences of at most 2048 tokens."""
    return packing.pack(docs, tokenizer_file())


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
