"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and mix documents.

Each stage takes (spark, docs, folder), where docs has the columns of the documents
table and folder holds the labels and benchmark tables. All but the last return
the same columns; other columns of docs stay as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import decontaminate, mixing, quality, secrets, similar
from rollcall.llm.jobs import trusted_ids
from rollcall.session import new_work_folder
from rollcall.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """docs with another text, and its length where the table keeps that."""
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity is unusual for their language, and empty ones."""
    return quality.keep_good(docs, quality.fit(docs, trusted_ids(spark, folder), "doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id of each group of texts that share four fifths of their five-word shingles.

    Of rows that repeat both doc_id and text one stays. Rows without a doc_id all stay.
    """
    gone = similar.join(docs, "doc_id").where("component != id").select(F.col("id").alias("doc_id")).distinct()
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (docs.join(gone.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
            .withColumn("_row", own).dropDuplicates(["doc_id", "text", "_row"]).drop("_row"))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut all words that stand in a phrase of ten benchmark words."""
    found = decontaminate.search(docs, read_table(spark, folder, "benchmark"), "item_id", rewrite=True)
    return _with_text(found, F.col("text")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of credentials."""
    found = secrets.scan(docs, "doc_id", new_work_folder(spark, "ledger")).where(F.size("spans") > 0).select("blob", "spans").distinct()
    blob = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    joined = docs.withColumn("_blob", blob).join(found.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).hint("shuffle_hash"), "_blob", "left")
    return _with_text(joined, F.when(F.col("_spans").isNull(), F.col("text")).otherwise(secrets.redact(F.col("text"), F.col("_spans")))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each with its number of copies (column copies)."""
    taken = (mixing.mix(docs, "doc_id").where("copies > 0").groupBy(F.col("id").alias("_id")).agg(F.max("copies").alias("_copies")))
    return docs.join(taken.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(taken["_id"])).select(*docs.columns, F.col("_copies").alias("copies"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_text),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs, work = read_table(spark, folder, "documents"), new_work_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
