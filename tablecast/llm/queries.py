"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.llm.bpe import BytePairEncoding
from tablecast.llm.cosine_dedup import near_duplicate_vectors
from tablecast.llm.extraction import ExtractionModel
from tablecast.llm.filter_audit import (
    SubsetSurvivors,
    order_report,
    with_copy_flag,
    with_text_counts,
)
from tablecast.llm.knn import top_k_join
from tablecast.llm.language import LanguageModel
from tablecast.llm.lines import drop_common_lines
from tablecast.llm.merkle import Manifest, Postorder
from tablecast.llm.minhash import MinHash, near_duplicates
from tablecast.llm.packing import pack_sequences
from tablecast.llm.substrings import remove_repeats
from tablecast.llm.toxicity import ToxicityModel
from tablecast.llm.vectors import is_finite_vector
from tablecast.llm.warc import Archive
from tablecast.llm.words import word_count
from tablecast.session import get_shared_dir
from tablecast.sources.files import Folder
from tablecast.sources.inputs import repartition_small_input
from tablecast.sources.scratch import written

# Multilingual byte-level BPE vocabulary, located in ``$TOKENIZER_DIR``.
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Matches whitespace other than a single space.
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_table(
    spark: SparkSession, sf_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read ``<sf_dir>/<name>.parquet``; ``spread`` repartitions a small table across all cores."""
    location = Folder(spark, str(sf_dir)) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    return repartition_small_input(df, location) if spread else df


def in_fold(fold: int, folds: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of its ``doc_id`` modulo ``folds``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbors of every 20th embedding, after quantizing to 1/64."""
    embeddings = read_table(spark, sf_dir, "embeddings", spread=False)
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = embeddings.filter(is_finite_vector(F.col("embedding"))).select(
        "vec_id", quantized.alias("embedding")
    )
    neighbors = top_k_join(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, skip_own_id=True
    )
    return neighbors.withColumnRenamed("neighbor_id", "vec_id")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(0, folds=5)
    labels = read_table(spark, sf_dir, "labels", spread=False)
    model = ToxicityModel.fit(docs, labels.filter(~is_held_out))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(
    spark: SparkSession, sf_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and fetch them by URL."""
    pages = read_table(spark, sf_dir, "pages")
    path = archive_dir or Folder(spark, get_shared_dir(spark)).fresh("archive-").path
    fetched = Archive.write(pages, path, min_revisit_bytes=100).fetch(pages)
    return fetched.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third of them from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(1, folds=3)
    prediction = (
        LanguageModel.fit(docs.filter(~is_held_out)).predict("text").alias("found")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of every page, without menus, ads, comments or other boilerplate."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select(
        "page_id", "url", ExtractionModel.fit(pages).extract("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose two-word shingles have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, sf_dir, "documents")
    return near_duplicates(docs, threshold=0.8, minhash=MinHash(shingle_words=2))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; count removed words and hash the rest."""
    result = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("deduplicated.text", _IRREGULAR_SPACE_PATTERN, " ")
    )
    return result.select(
        "doc_id",
        "deduplicated.n_words",
        "deduplicated.n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98."""
    embeddings = read_table(spark, sf_dir, "embeddings", spread=False)
    return near_duplicate_vectors(embeddings, label_col="label", threshold=0.98)


def document_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode every document with the multilingual byte-level BPE vocabulary."""
    encoding = BytePairEncoding.load(VOCABULARY_FILE, tokenizer_dir)
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", encoding.round_trip("text").alias("trip")).select(
        "doc_id",
        (F.length("trip.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign all documents to sequences of length 512 to 8,192, based on their word counts."""
    return pack_sequences(read_table(spark, sf_dir, "documents"), word_count("text"))


def document_proofs(
    docs: DataFrame, replica: DataFrame, manifest_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of ``docs`` and verify each document is unchanged in ``replica``."""
    spark = docs.sparkSession
    path = manifest_dir or Folder(spark, get_shared_dir(spark)).fresh("manifest-").path
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    manifest = Manifest.write(docs, path, columns, shape=Postorder(arity=3))
    return manifest.verify(replica).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
            "proof_sha256"
        ),
        "folded_root",
        "verified",
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report total and high-quality documents removed per language for each order of five filters.

    The filters remove texts that are short (A), repetitive (B) or heavily capitalized (C), contain
    markup characters (D), or duplicate an earlier text (E).
    """
    docs = with_text_counts(read_table(spark, sf_dir, "documents"))
    counts = F.col("counts")
    failure_conditions = {
        "A": counts["words"] < 100,
        "B": 100 * counts["distinct_words"] < 80 * counts["words"],
        "C": 100 * counts["capitals"] > 10 * counts["characters"],
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    failure_flags = [
        condition.alias(name) for name, condition in failure_conditions.items()
    ]
    flagged_docs = written(docs.select("doc_id", "lang", digest, *failure_flags))
    flagged_docs = with_copy_flag(flagged_docs, "digest", output="E")

    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = read_table(spark, sf_dir, "labels", spread=False).groupBy("doc_id")
    labels = labels.agg(
        *[
            F.bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        ]
    )
    pass_counts = SubsetSurvivors.count(
        flagged_docs.join(labels, "doc_id", "left"),
        failures={name: F.col(name) for name in "ABCDE"},
        part=F.col("lang"),
        labels={name: F.col(name) for name in label_conditions},
    )
    return order_report(pass_counts)


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents; count them and hash the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs, min_documents=10, min_chars=1).select(
        "doc_id",
        "deduplicated.n_lines",
        F.size("deduplicated.dropped").cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce("deduplicated.text", F.lit("")), 256).alias("kept_sha256"),
    )
