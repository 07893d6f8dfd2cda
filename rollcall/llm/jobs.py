"""Corpus jobs over a folder of stored tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import codes, decontaminate, language, mixing, phrases, quality, repeats, secrets, similar, toxicity, urls, vectors, warc
from rollcall.session import new_work_folder
from rollcall.tables import read_table

#: Verdicts for hosts and paths of stored pages; every other URL is judged by what these teach.
URL_RULES = [
    urls.Rule("org", "/", blocks=False),
    urls.Rule("example.org", "/es/", blocks=True),
    urls.Rule("example.org", "/en/1", blocks=True),
    urls.Rule("com", "/fr/", blocks=False),
    urls.Rule("com", "/de/", blocks=True),
]


def _fold(doc_id: str, folds: int):
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from context trees of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    trees = language.fit(docs.where(_fold("doc_id", 5) != 0), "doc_id")
    return (language.identify(docs, trees, "doc_id")
            .select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, learnt from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic").where(_fold("id", 4) != 2)
    return (toxicity.score(docs, toxicity.fit(docs, labels, "doc_id"), "doc_id")
            .select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending"))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good text, in the column id."""
    return read_table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of all trusted ones, and whether it is accepted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality.score(docs, quality.fit(docs, trusted_ids(spark, folder), "doc_id"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold phrases of which benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.search(docs, read_table(spark, folder, "benchmark"), "item_id")
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    return mixing.mix(read_table(spark, folder, "documents"), "doc_id").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, with counts by kind."""
    found = secrets.scan(read_table(spark, folder, "documents"), "doc_id", new_work_folder(spark, "ledger"))
    base = F.filter("spans", lambda x: x["rule"] < 3)

    def text(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, then read each back through the capture index."""
    pages, archives = read_table(spark, folder, "pages"), new_work_folder(spark, "archives")
    warc.write(pages, archives, "page_id")
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    (warc.lookup(keys, archives).select("page", "record_type", "refers_to", "digest", F.length("payload").cast("long").alias("payload_bytes"),
                                        F.sha2("payload", 256).alias("payload_digest")).write.parquet(f"{archives}/read"))
    read = spark.read.parquet(f"{archives}/read")
    whole = (read.where("record_type = 'response'").groupBy(F.col("page").alias("refers_to"), F.col("payload_digest").alias("digest"))
             .agg(F.max("payload_bytes").alias("n")))
    is_revisit = F.col("record_type") == "revisit"
    return (read.join(whole, ["refers_to", "digest"], "left")
            .select(F.col("page").alias("page_id"), F.when(is_revisit, F.col("n")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                    F.when(is_revisit, F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to"))


def deduplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all vectors with a cosine of 0.9 or more and keep the first of each component."""
    found = vectors.near_duplicates(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def link_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles overlap by nine tenths or more."""
    found = similar.join(read_table(spark, folder, "documents"), "doc_id", n_words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that stands earlier in the documents."""
    found = repeats.remove(read_table(spark, folder, "documents"), "doc_id")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all vectors, with their errors by vector and by label."""
    return codes.compress(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label").withColumnRenamed("id", "vec_id")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge(read_table(spark, folder, "pages"), "page_id", "url", URL_RULES).withColumnRenamed("id", "page_id")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The most strongly bound phrases of every language."""
    return phrases.collocations(read_table(spark, folder, "documents").select("lang", "text"))
