"""Prepares a corpus of documents for training a language model.

Each stage takes what the one before kept, and its decisions take effect: texts of
poor quality go, then copies, then all but one of each group of near duplicates, then
documents that contain benchmark items. The last stage turns the texts into token ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm import bpe, decontaminate, exact_dedup, quality, simhash
from salesengine.session import materialize
from salesengine.sources.tables import read_table


# Tells rows apart that share a document id or have none.
ROW_KEY = "__row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``ROW_KEY``: the row's file and place in it, which every scan finds again.

    Rows that do not come from files are stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", place.alias(ROW_KEY))
    except AnalysisException:
        return _keyed(materialize(docs, "rows"))


def _ranked(keyed: DataFrame) -> DataFrame:
    """``keyed`` with ``__row``, which orders rows by document id, nulls last, and then by key."""
    return keyed.withColumn("__row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY))


def _without(keyed: DataFrame, dropped: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of ``keyed`` without the rows whose key is in ``dropped``.

    The keys are stored first, so that Spark knows their size and sends them to the
    documents, rather than moving all texts, whenever they are few enough.
    """
    return keyed.join(materialize(dropped.distinct(), "dropped"), ROW_KEY, "left_anti").select(*columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    keyed = _keyed(docs)
    groups = exact_dedup.duplicate_groups(_ranked(keyed), id_col="__row")
    return _without(keyed, groups.where("NOT kept").select(f"__row.{ROW_KEY}"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest document id, of each group of near duplicates."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(_ranked(keyed), shingle_words=3, max_distance=3, id_col="__row")
    return _without(keyed, groups.where("__row <> component_id").select(f"__row.{ROW_KEY}"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows that contain no benchmark item."""
    keyed = _keyed(docs)
    found = decontaminate.contained_items(keyed, read_table(spark, data_dir, "benchmark"), doc_id=ROW_KEY)
    return _without(keyed, found.select(ROW_KEY), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encoded(docs, bpe.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each result is stored before the next stage reads it. The stored tables, the last one
    included, are removed when the session's process ends.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus")
    return docs
