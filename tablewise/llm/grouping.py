"""Connected components of a link table, by hooking and path compression over the whole cluster.

It is union-find as joins: every item points to a parent. Linked items with different parents hook
the larger parent to the smaller one, then pointers skip a generation. No task or the driver ever
holds a component, and each step is written to the shared folder, so lost executors cost one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.workspace import new_run_dir


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), every linked item as `item` with the smallest item of its component (`root`).

    Links with a null end are left out.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    left = written(links.where("a <> b").select(low, high).distinct(), "links-0")
    pairs = [left.select(F.col("b").alias("item"), F.col("a").alias("root")), left.select(F.col("a").alias("item"), F.col("a").alias("root"))]
    parents = pairs[0].unionByName(pairs[1]).groupBy("item").agg(F.min("root").alias("root"))
    parents, step = written(parents, "parents-0"), 0
    while True:
        step += 1
        # Pointers skip a generation until all lead to a root.
        while True:
            above = parents.select(F.col("item").alias("root"), F.col("root").alias("higher"))
            skipped = parents.join(above, "root").select("item", F.col("higher").alias("root"), (F.col("higher") != F.col("root")).alias("moved"))
            skipped = written(skipped, f"parents-{step}")
            parents, step = skipped.select("item", "root"), step + 1
            if skipped.where("moved").isEmpty():
                break
        # Links between trees; those inside one have done their work.
        for end in ("a", "b"):
            left = left.join(parents.withColumnsRenamed({"item": end, "root": f"{end}_root"}), end).select(
                *[name for name in left.columns if name != end], f"{end}_root"
            ).withColumnRenamed(f"{end}_root", end)
        left = left.where("a <> b").select(low, high).distinct()
        left = written(left, f"links-{step}")
        if left.isEmpty():
            return parents
        hooks = left.groupBy("b").agg(F.min("a").alias("hook")).withColumnRenamed("b", "item")
        parents = parents.join(hooks, "item", "left").select("item", F.coalesce("hook", "root").alias("root"))
        parents = written(parents, f"hooked-{step}")
