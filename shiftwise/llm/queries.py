"""The text operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe
from .decontaminate import find_contamination
from .html_text import extract_text
from .licenses import detect_licenses
from .near_duplicates import group_near_duplicates
from .phrases import mine_phrases
from .quality import fit_quality, score_quality
from .quality_rules import fit_rules, judge_texts
from .repeated_spans import remove_repeats
from .token_alignment import align_tokens
from .token_counts import count_tokens
from .top_k import search
from .url_rules import judge_urls

#: Hosts and path prefixes with their verdicts.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Longest text, in tokens, that fits a training window.
TOKEN_LIMIT = 512


#: How much of a table a Python worker is given at a time.
BATCH_BYTES = "4m"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table, in a session that hands it to Python in small batches.

    Spark's own limit is 10,000 rows, which for whole documents takes some
    hundred MB in each worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names, with the places of the plain phrases."""
    found = detect_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("detections", lambda d: d["always"])
    starts = F.transform(phrases, lambda d: d["start"].cast("long"))
    names = lambda detections: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(phrases).alias("base_labels"), names(F.col("detections")).alias("labels"),
        F.col("coverage").alias("score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, by shingles of four words."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs, shingle=4).select("doc_id", "n_shingles", "component_id", "kept")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of test items, and of which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages that stand in an earlier one, and how much went."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", F.length("text").alias("n_before"))
    cleaned = remove_repeats(docs)
    return cleaned.select("doc_id", "text", (F.col("n_before") - F.length("text")).cast("long").alias("n_removed"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    docs = read(spark, tables_dir, "documents")
    coded = docs.select("doc_id", bpe.coder(spark, vocabulary)("text").alias("coded"))
    return coded.select("doc_id", bpe.id_count(F.col("coded.ids")).alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document; a quarter of the ids never takes part in training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, read(spark, tables_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return search(vectors, vectors.filter("vec_id % 100 = 0"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, bpe.read_vocabulary(VOCABULARY))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, bpe.read_vocabulary(VOCABULARY), bpe.read_model(PIECE_MODEL), digest=True)
    return aligned.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tightest phrases of two to four words in each language."""
    return mine_phrases(read(spark, tables_dir, "documents"))


def text_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats in every document, and whether it is good enough to keep."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge_texts(docs, fit_rules(docs, read(spark, tables_dir, "labels")))
    return judged.drop("text")
