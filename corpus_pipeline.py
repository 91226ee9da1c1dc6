"""From raw documents to tokens: keeps good text, one copy of each, free of benchmark items.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step
before it kept and the folder of the other tables.  All but the last return documents with
their columns unchanged; the last returns their tokens' digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.decontamination import without_leaks
from tillroll.llm.near_duplicates import first_of_each_class
from tillroll.llm.quality_model import quality_score
from tillroll.llm.quality_rules import quality_verdict, trusted_ratios
from tillroll.session import work_dir
from tillroll.sources.landing import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = queries.quality_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    ratios = trusted_ratios(docs, queries.trusted_documents(spark, folder))
    return docs.where(quality_verdict(F.col("text"), ratios)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-equal documents."""
    return first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the remaining documents."""
    return queries.token_digests(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is written before the next
    stage reads it, so a lost executor costs one stage's tasks at most."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
