"""Secret scan with an incremental ledger of text blobs.

Every version of a text is known by the SHA-256 of its content. The ledger holds
what each version of the rules found in each blob, nothing included, so a blob is
scanned once however many paths and versions hold it. Findings are joined back
to all of them. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A private key from its BEGIN to its END line. Where END is missing it takes the header
#: fields and key lines that follow, and a short last line. Line breaks may be written as \n.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+[A-Z][A-Za-z]*+-[A-Za-z-]++: [^\r\n\\]*+)*+"
    r"(?:[^A-Za-z0-9+/=]{1,20}+[A-Za-z0-9+/=]{16,}+)*+"
    r"""(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+[A-Za-z0-9+/=]{1,15}+(?=[\x20\t]*+(?:[\r\n"'\\]|\z))|\x20[A-Za-z0-9+/]{1,14}+={1,2}+)?+)"""
)
#: Kind, pattern, group that must have a least length, and that length.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
    ("private_key", PRIVATE_KEY, 0, 1),
)
#: Goes up with every change of the rules.
RULES_VERSION = 2
SPANS = "array<struct<start: int, rule: int, end: int, kind: string>>"


def _spans(text: Column, number: int) -> Column:
    """Spans of one rule: lengths of the matches and of the text between them add up to places."""
    kind, pattern, group, least = RULES[number]
    rule = F.lit(pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, rule, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, rule, F.lit(group)), F.length).alias("secret"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        at = done["at"] + x["gap"]
        span = F.struct(at.alias("start"), F.lit(number).alias("rule"), (at + x["match"]).alias("end"), F.lit(kind).alias("kind"))
        return F.struct((at + F.coalesce(x["match"], F.lit(0))).alias("at"),
                        F.when(x["secret"] >= least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(lengths, start, step, lambda x: x["spans"])).otherwise(F.array().cast(SPANS))


def find(text: Column) -> Column:
    """All spans of secrets by start, then rule: start, rule, end (characters, end exclusive) and kind."""
    return F.array_sort(F.concat(*(_spans(text, i) for i in range(len(RULES)))))


def scan(versions: DataFrame, id_col: str, ledger: str, text_col: str = "text") -> DataFrame:
    """id, blob and spans for every row, repeated rows too; ``ledger`` is a folder in the shared store.

    Adds the blobs that this version of the rules hasn't seen to the ledger. A null
    text is an empty blob. Run one scan on a ledger at a time.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = versions.select(F.col(id_col).alias("id"), F.sha2(text.cast("binary"), 256).alias("blob"), text.alias("text"))
    seen = spark.createDataFrame([], f"blob string, spans {SPANS}, version int")
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        seen = spark.read.schema(seen.schema).parquet(ledger)
    seen = seen.where(F.col("version") == RULES_VERSION)
    new = (rows.select("id", "blob").join(seen, "blob", "left_anti")
           .groupBy("blob").agg(F.min("id").alias("first")))
    match = (rows["blob"] == new["blob"]) & rows["id"].eqNullSafe(new["first"])
    found = rows.join(new.hint("shuffle_hash"), match, "left_semi").select("blob", find(F.col("text")).alias("spans"))
    (found.groupBy("blob").agg(F.first("spans").alias("spans")).withColumn("version", F.lit(RULES_VERSION))
     .write.mode("append").parquet(ledger))
    known = spark.read.parquet(ledger).where(F.col("version") == RULES_VERSION).select("blob", "spans")
    return rows.select("id", "blob").join(known, "blob")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of each run of overlapping spans."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, x: Column) -> Column:
        new = F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))).otherwise(text)
