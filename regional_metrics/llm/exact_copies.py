"""Exact copies: groups of documents whose texts are equal without their white space.

Each task first reduces its own rows to one per content. The digests of the
largest groups are dealt out under several salts and their winners are combined
afterwards, so a text that fills a third of the table never meets in one task.
Both steps group by the whole content next to its digest: texts are compared in
full, not only by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WORD_SPACE

#: The rank within a group is one number, which hash aggregation can keep in
#: place: code points * ID_SPAN + (2**63 - id). Ids span 2**64 values.
RANK = "decimal(38,0)"
ID_SPAN = "20000000000000000000"
ID_TOP = "9223372036854775808"
#: So many of the largest groups are salted; no other can hold more than one in so many rows.
SALTED = 1000


def _number(value: str) -> F.Column:
    return F.lit(value).cast(RANK)


def content_of(text: Column) -> Column:
    """What texts are compared by: the text without white space, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WORD_SPACE, "")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after white space (space, tab to carriage
    return) is deleted; null counts as empty. Of equal texts the one with the
    most code points stays, then the smallest id; a null id stays only if its
    group has no other of that length. Rows that repeat an id and text all count
    and all carry the same answer. An empty table gives an empty result. Should
    two contents ever share a digest, the job stops.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc_id = F.col(id_col).cast("long")
    below = F.coalesce(_number(ID_TOP) - doc_id.cast(RANK), _number("0"))
    rows = docs.select(doc_id.alias("doc_id"), content_of(F.col(text_col)).alias("content"),
                       (F.length(text).cast("decimal(10,0)") * _number(ID_SPAN) + below).cast(RANK).alias("rank"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    large = (rows.groupBy("text_sha256").count().where("count > 1").orderBy(F.desc("count"), "text_sha256").limit(SALTED)
             .select("text_sha256", F.lit(True).alias("large")))
    marked = rows.join(F.broadcast(large), "text_sha256", "left")
    totals = F.max("best").alias("best"), F.sum("n").alias("n")
    firsts = F.max("rank").alias("best"), F.count("*").alias("n")
    winners = (marked.where("large").groupBy("text_sha256", "content", (F.spark_partition_id() % salts).alias("salt"))
               .agg(*firsts).groupBy("text_sha256", "content").agg(*totals))
    merged = marked.where("large IS NULL").groupBy("text_sha256", "content").agg(*firsts).union(winners)
    groups = merged.groupBy("text_sha256").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"),
                                               F.count("*").alias("contents"))
    groups = groups.where(F.assert_true(F.col("contents") == 1, F.lit("different texts share a digest")).isNull())
    behind = F.col("best") % _number(ID_SPAN)
    keep_id = F.when(behind != 0, (_number(ID_TOP) - behind).cast("long"))
    return (rows.drop("content").join(groups, "text_sha256")
            .select("doc_id", keep_id.alias("keep_id"), "group_size",
                    (F.col("rank") == F.col("best")).alias("kept"), "text_sha256"))
