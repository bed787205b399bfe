"""Cleaning a document table for language-model training, stage by stage.

Each stage reads what the one before it kept, as a written table; all but the
last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import bpe
from shiftwise.llm.columns import with_row_id, write_once
from shiftwise.llm.decontaminate import WORD, remove_contaminated
from shiftwise.llm.near_duplicates import group_near_duplicates
from shiftwise.llm.quality import fit_quality, score_quality
from shiftwise.llm.queries import VOCABULARY, read
from shiftwise.llm.repeated_spans import remove_repeats


NAMED = ("doc_id", "text")


def apart(docs: DataFrame) -> DataFrame:
    """Id and text beside a struct of all other columns, so that results never take a column's place."""
    return docs.select(*NAMED, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in NAMED]).alias("row"))


def joined(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``apart`` with the columns of ``docs`` again."""
    return found.select(*[F.col(c) if c in NAMED else F.col("row")[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones.

    NULL and empty texts are judged like any text without words.
    """
    model = fit_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return joined(score_quality(apart(docs), model).filter("predicted = 1"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Documents without words are in no group and stay, as do repeated rows of one id.
    """
    return joined(group_near_duplicates(apart(docs)).filter("kept"), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; documents that this empties go."""
    has_words, before = F.coalesce(F.col("text").rlike(WORD.pattern), F.lit(False)), with_row_id(docs)
    cut = remove_repeats(docs.withColumn(before, has_words)).filter(has_words | ~F.col(before))
    length = F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", length).select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; texts without words hold none."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; NULL and empty texts have none."""
    coder = bpe.coder(spark, bpe.read_vocabulary(VOCABULARY))
    coded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"), coder("text").alias("coded"))
    ids, same = F.col("coded.ids"), F.col("coded.text") == F.col("text")
    return coded.select("doc_id", "lang", "source", bpe.id_count(ids).alias("n_tokens"), ids.alias("ids"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_test_items),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir))
    return docs
