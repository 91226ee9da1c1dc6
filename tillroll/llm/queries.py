"""The text operators bound to a folder of tables: ``fn(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import encode_documents
from tillroll.llm.decontamination import find_leaks
from tillroll.llm.extraction import extract_text, learn_weights
from tillroll.llm.filter_audit import filter_interactions as audit_filters
from tillroll.llm.licenses import find_licenses
from tillroll.llm.near_duplicates import near_duplicate_classes
from tillroll.llm.quality_model import TRAINING_DOCUMENTS, AttentionModel, fit_quality_model, quality_score
from tillroll.llm.samples import fold, labelled_sample
from tillroll.llm.sharding import assign_shards
from tillroll.llm.token_counts import byte_pieces, count_pieces
from tillroll.llm.toxicity import TRAINING_DOCUMENTS as TOXICITY_DOCUMENTS
from tillroll.llm.toxicity import fit_toxicity_model, toxicity_score
from tillroll.llm.warc import read_warc, write_warc
from tillroll.session import work_dir
from tillroll.sources.landing import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of the token ids and of the decoded text of each document.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default ``word_bpe_49k.json`` in
    the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(docs, Path(path).read_text(encoding="utf-8"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with a byte-pair vocabulary."""
    return token_digests(_table(spark, folder, "documents"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people labelled as good text."""
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-equal documents that each document belongs to."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Quality classifier fitted on labelled documents outside the held-out fold."""
    usable = fold(F.col("doc_id"), 3) != 1
    return fit_quality_model(labelled_sample(docs, labels, "quality", usable, TRAINING_DOCUMENTS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold in three is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, _table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold in five is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity_model(labelled_sample(docs, labels, "toxic", ~held_out, TOXICITY_DOCUMENTS))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document, by the vocabulary ``byte_bpe_50k.json``
    in the folder that ``TOKENIZER_DIR`` names."""
    docs = _table(spark, folder, "documents")
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    counts = count_pieces(F.col("text"), byte_pieces(tokenizer), docs)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    shards = assign_shards(_table(spark, folder, "documents"), 40)
    return shards.select("*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives and read back."""
    pages = _table(spark, folder, "pages")
    archives = work_dir(spark, "warc")
    write_warc(pages, archives)
    kind = pages.schema["page_id"].dataType
    ids = [F.col(old).cast(kind).alias(new) for old, new in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return read_warc(spark, f"{archives}/archives").select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1], "url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", "url", extract_text(F.col("html"), learn_weights(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names, by fixed phrases and by the wording of notices."""
    found = find_licenses(_table(spark, folder, "documents"))
    places, fixed = F.col("phrases.place"), F.col("phrases.label")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(fixed).alias("base_labels"),
        listed(F.concat(fixed, F.col("notices.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
