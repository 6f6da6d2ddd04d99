"""Connected components of links between documents, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared folder and read back: later steps start from storage, not from lineage."""
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``a, b`` links to ``doc_id, component_id``, the smallest id reachable, for each id in a link.

    Each round gives every id the least label among its own and its neighbours',
    then the label of that label, so rounds grow with the logarithm of the
    longest chain. Hot ids are reduced by partial aggregation.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label"))
                    .withColumn("label", F.least("doc_id", "label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["doc_id"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(near, F.col("doc_id") == F.col("a")).select(
            "doc_id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("doc_id").alias("label"), F.col("label").alias("further"))
        following = stored(nearer.join(jump, "label").select("doc_id", F.least("label", "further").alias("label"),
                                                             (F.least("label", "further") != F.col("old")).alias("moved")), "labels")
        labels = following.select("doc_id", "label")
        if following.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component_id")
