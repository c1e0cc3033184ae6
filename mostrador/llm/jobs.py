"""Named jobs over the tables of a folder: ``documents`` and ``embeddings``.

Each takes ``(spark, folder)`` and returns a DataFrame.  Jobs on tokens take the
tokenizer file ``word_bpe_49k.json`` from the folder that the environment
variable TOKENIZER_DIR names, or another file as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm import embedding_codes, host_rules, impact_search, language_model, merge_stream, mixing, packing, quality_model, secret_ledger, shingle_join, slot_sharding, token_files
from mostrador.plans.refresh import run_store, shared_root
from mostrador.sources.store import TableStore
from mostrador.streaming.order_pages import input_identity

GOOD_LABELS = "quality = 1 and toxic = 0"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def lasting_store(spark: SparkSession, folder: str) -> TableStore:
    """What jobs on a folder's documents remember from one run to the next."""
    return TableStore(spark, f"{shared_root(spark)}/mostrador-documents/{input_identity(spark, f'{folder}/documents.parquet')}")


def tokenizer_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens."""
    pieces = packing.pack(read_documents(spark, folder), tokenizer_file(tokenizer))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("document_tokens").alias("doc_tokens"), "sequence_id", "offset")


def token_file_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of all documents to files, and list what those hold."""
    path = f"{run_store(spark).root}/tokens"
    token_files.write_token_files(read_documents(spark, folder), path, tokenizer_file(tokenizer))
    found = token_files.read_token_files(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    found = merge_stream.encode_and_decode(read_documents(spark, folder), tokenizer_file(tokenizer))
    return found.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each text of ``benchmark``."""
    return impact_search.search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix(read_documents(spark, folder))
    taken = mix.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    found = mix.documents.join(taken, "row", "left")
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_shards(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Documents in 24 shards of near equal bytes.  The slot map in ``store``
    is edited where sizes have changed since the last run."""
    placed = slot_sharding.shard(read_documents(spark, folder), store or lasting_store(spark, folder), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 5-word shingles."""
    return shingle_join.near_duplicates(read_documents(spark, folder))


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from a passable host."""
    return host_rules.judge(read_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Secrets in all documents, with a digest of those of the first three kinds.
    Texts that the ledger in ``store`` already holds aren't scanned again."""
    store = store or lasting_store(spark, folder)
    found = secret_ledger.scan(read_documents(spark, folder), f"{store.root}/secret_ledger")
    plain = F.filter("spans", lambda s: s["rank"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_ledger.describe(plain), 256).alias("base_sha256"), secret_ledger.describe(F.col("spans")).alias("spans"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text under a language model; a tenth of the
    documents, chosen by the checksum of their id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return language_model.score(read_documents(spark, folder), ~held_out)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return embedding_codes.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_quality(spark: SparkSession, folder: str, share: float = 0.5) -> DataFrame:
    """Which documents are like those labelled good and not toxic, and a sample of
    a ``share`` of all documents in proportion to that likeness."""
    return quality_model.classify(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), GOOD_LABELS, share=share)
