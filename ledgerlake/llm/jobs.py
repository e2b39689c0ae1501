"""Named jobs over a folder of tables, each taking ``(spark, folder)`` and returning a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm import (
    alignment, decontaminate, extraction, jaccard, lines, mixing, quality, sharding, substrings, token_counts, toxicity, vector_codes,
)

SHARDS = 8
#: Weights of the sources, in their order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeating_weights(sources: list[str | None]) -> list[int]:
    return [SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k in range(len(sources))]


def quality_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    q = F.col("quality")
    return quality.judge(docs).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.base_failed(q).alias("base_failed"), "kept", *[q[c].alias(c) for c in ("ratio", "n_chunks", "n_bad_chunks")],
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the words that lie in passages of benchmark items, and those items."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    taken = mixing.mix(_table(spark, folder, "documents"), repeating_weights, MIX_SHARE)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def kd_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in eight shards of near equal bytes."""
    placed = sharding.shard(_table(spark, folder, "documents"), shards=SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counting(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document by greedy longest match.

    ``vocabulary`` is by default the word-piece file in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, path).select("doc_id", "n_tokens", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    text = F.col("main_text")
    return extraction.extract(_table(spark, folder, "pages")).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.link(_table(spark, folder, "documents"), width=3, percent=90)


def line_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of each document with its class of lines that differ by two edits at most."""
    return lines.classify_lines(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that the corpus repeats."""
    docs = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "removal.n_removed", "removal.n_spans",
        F.sha2("removal.kept", 256).alias("kept_sha256"),
    )


def vector_coding(spark: SparkSession, folder: str) -> DataFrame:
    """A code of sixteen bytes for each embedding, and what it loses, by vector and by label."""
    coded, books = vector_codes.encode(_table(spark, folder, "embeddings"), carried=("label",))
    coded = stored(coded, "coded_vectors")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(labels, coded["label"].eqNullSafe(labels["of"])).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer meet in each document.

    ``tokenizers`` is the folder of both files, by default the one that TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_corpus(
        _table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model")
    )
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
