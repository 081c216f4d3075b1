"""From raw documents to packed training sequences.

Four stages in a row: drop poor texts, drop texts in no known language, keep one document of each
group of near-duplicates, and pack what remains. Each stage's result is written before the next one
reads it, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import language, near_duplicates, packing, quality_classifier
from rentscope.llm.token_ids import default_tokenizer
from rentscope.storage import TableStore

#: Least probability of being a good text, and of the predicted language.
LEAST_QUALITY = 0.5
LEAST_CERTAINTY = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts, learned from the labels of the data folder."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality_classifier.fit_quality_model(quality_classifier.training_rows(docs.select("doc_id", "text"), labels))
    score = quality_classifier.score_features(quality_classifier.text_features(F.col("text")), model)
    return docs.filter(score >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose text is surely in a language that the table's ``lang`` column names."""
    found = language.predict_language(docs, language.fit_language_model(docs))
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows that repeat a doc_id count once."""
    kept = near_duplicates.near_duplicates(docs).filter("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(docs.filter("doc_id IS NULL")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the remaining documents, as pieces with their ids."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    store = TableStore.scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        store.overwrite(stage(spark, docs, data_dir), name.replace(" ", "-"))
        docs = store.read(name.replace(" ", "-"))
    return docs
