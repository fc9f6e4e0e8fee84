"""One query per operator: apply it to its whole table and return a digest of the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.llm import alignment, contamination, html_text, jaccard, katz, language, merkle, nearest, packing, repeats, sharding, token_store, top_products
from lexiscore.session import scratch_path

END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(documents, _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, from profiles of the documents that aren't held out."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", language.held_out("doc_id", 5).alias("held_out"))
    profiles = language.learn_profiles(documents.where("not held_out"))
    return language.predict_language(documents.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of each document after a full random shuffle into 16 shards of equal row counts."""
    shards = sharding.shuffle_into_shards(_table(spark, sf_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to a token store and describe each document read back from it."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(_table(spark, sf_dir, "documents"), path, _tokenizer(), END_ID)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequence and offset of each document's pieces, packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), _tokenizer(), END_ID)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    return nearest.nearest_neighbours(_table(spark, sf_dir, "embeddings"), "vec_id % 50 = 0")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of each document under a back-off model of the documents that aren't held out."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", language.held_out("doc_id", 10).alias("held_out"))
    scores = katz.score_texts(documents, "not held_out")
    return scores.select("doc_id", language.held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each web page."""
    pages = html_text.extract_articles(_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest document id."""
    return jaccard.near_duplicates(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without the 200-byte passages that occur more than once."""
    found = repeats.find_repeats(_table(spark, sf_dir, "documents"), columns=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document against a manifest of the table, after a copy that lost the line ends of every second text.

    The copy stands for a careless transfer: where the document id has an even
    CRC-32, it has no ``\\n`` left.  Documents that differ must fail their proof.
    """
    documents = _table(spark, sf_dir, "documents")
    lossy = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(lossy, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    digest = lambda text: merkle.row_digest("doc_id", "source", "lang", "n_chars", text)
    rows = documents.select("doc_id", "source", digest("text").alias("digest"), digest(copied).alias("copied_digest"))
    path = scratch_path(spark, "manifest")
    merkle.write_manifest(rows, path, group="source", key="doc_id", digest="digest")
    proofs = merkle.read_proofs(spark, path).withColumn("folded_root", merkle.folded_root("copied_digest"))
    return proofs.select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest().alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def largest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner products with every vector whose id is divisible by 50."""
    return top_products.largest_products(_table(spark, sf_dir, "embeddings"), "vec_id % 50 = 0")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary fit together in each document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_texts(_table(spark, sf_dir, "documents"), *files)
