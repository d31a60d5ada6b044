"""From raw documents to packed training sequences.

``STAGES`` names each step and its function of ``(spark, docs, folder)``. Every
step's result is written as Parquet and read again as the documents of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import jobs, language_id, mixing, ngram_join
from logweave.llm.tables import documents, written


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language, each with the one its text is in as ``lang``.

    Texts that are null, empty or have no letter go. If no document has a label to
    learn from, all others stay as they are. Repeated rows stay.
    """
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = language_id.identify_languages(docs, model, lang_out="_lang", score_out="_score")
    kept = labelled.filter(F.col("_lang") != language_id.UNDETERMINED)
    return kept.select(*(F.col("_lang").alias(c) if c == "lang" else c for c in docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose 5-word shingles overlap by 80 percent or more, that with the smallest id.

    Texts without a word have no copies. An empty table gives an empty one.
    """
    return ngram_join.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources at their target weights: documents repeated or left out as the mix takes them.

    A null source is one of its own. An empty table gives an empty one.
    """
    return (mixing.mix_sources(docs).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: the token ids of each piece of each document, and where they stand.

    Null and empty texts are an end token alone; repeated rows are packed one by one.
    """
    return jobs.token_sequences(docs)


STAGES = [
    ("identified", identified),
    ("without_near_copies", without_near_copies),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, step in STAGES:
        docs = written(step(spark, docs, folder), name)
    return docs
