"""From raw documents to training tokens: the stages of a corpus, in order.

Each stage takes the documents that the one before kept. :func:`run` writes
every stage's result to the shared checkpoint folder and reads it back, so a
lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm import minhash, mixing, pieces, pseudonyms, toxicity
from queuelens.llm.graph import saved
from queuelens.sources.tables import read_table

# Documents that score this or more are rejected as toxic.
TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents. The lexicon is learned from the labelled ones."""
    lexicon = toxicity.learned(toxicity.labelled_texts(docs, read_table(spark, folder, "labels")))
    return docs.where(toxicity.score_of(lexicon)("text") < TOXIC)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest ``doc_id``.

    A row that repeats a ``doc_id`` goes too; rows without one stay.
    """
    groups = minhash.near_duplicates(docs, words=5, percent=80)
    copies = groups.where(~F.col("kept")).select("doc_id").distinct()
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(copies, "doc_id", "left_anti")
    return once.select(docs.columns).unionByName(docs.where("doc_id is null"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by linked pseudonyms."""
    hidden = pseudonyms.text_replaced(pseudonyms.pseudonym_key(spark))("text")
    return docs.withColumn("text", hidden).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep or drop documents so that the sources reach their shares.

    A document from which the mix takes more words than it has appears more than
    once. Only a document at the end of a shard's quota is cut, to the words that
    the quota still covers. Documents without words or without ``doc_id`` give
    nothing to a mix and go.
    """
    taken = mixing.mixed(docs).select("doc_id", "size", "taken")
    copy = F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size"))))
    rows = docs.join(taken.where("taken > 0"), "doc_id").withColumn("copy", copy)
    left = F.col("taken") - F.col("copy") * F.col("size")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(mixing.first_words("text", left))
    rows = rows.withColumn("text", text)
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.sampled_pieces(docs, pieces.model_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("personal_data", with_pseudonyms),
    ("source_mix", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
