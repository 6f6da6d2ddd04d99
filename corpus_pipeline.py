"""From raw documents to padded training batches.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns a DataFrame, which ``run`` writes as Parquet to the shared folder and
reads back as the next step's ``docs``. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regional_metrics.llm import exact_copies, language, near_copies, packing, personal_data
from regional_metrics.llm.components import stored
from regional_metrics.llm.jobs import BATCH_TOKENS


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that no language model accepts."""
    model = language.fit_languages(docs)
    return docs.where(language.language_of(model)(F.col("text"))["accepted"])


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    # Ids may be missing or repeated, so rows are found again by id and content together.
    digest = F.sha2(exact_copies.content_of(F.col("text")), 256)
    longest = Window.partitionBy("_key").orderBy(F.length("text").desc())
    rows = (docs.withColumn("_key", F.concat_ws(":", "doc_id", digest))
            .withColumn("_nth", F.row_number().over(longest)).where("_nth = 1"))
    kept = exact_copies.exact_copies(docs).where("kept").select(F.concat_ws(":", "doc_id", "text_sha256").alias("_key"))
    return rows.join(kept, "_key", "left_semi").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    # Ids may be missing or repeated, so rows are compared under numbers of their own, stored to stay the same.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_copies.near_copies(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data and renew the number of characters."""
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into batches of a byte budget with the least padding."""
    sized = docs.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    return packing.pack(sized, "n_bytes", BATCH_TOKENS, "doc_id")


STAGES = [("language", known_language), ("exact copies", without_exact_copies), ("near copies", without_near_copies),
          ("personal data", without_personal_data), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
