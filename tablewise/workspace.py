"""Where jobs write tables, checkpoints and quarantines.

Outputs go under the folder the cluster names in ``spark.checkpoint.dir``: a
shared, fault-tolerant location every executor can reach. It is read from the
session, never invented here, so a job never writes to one machine's local disk.
Each run takes its own fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder that every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tablewise/{job}/{uuid.uuid4().hex}"


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that shuffles of finished steps still take.

    Spark deletes a shuffle's files once the driver has collected the garbage of its
    query, which a driver with enough memory may not do for half an hour."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def run_concurrently(actions, max_parallel: int = 4) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Each action is submitted from its own thread, so the scheduler can fill idle
    executor slots of one job with tasks of another; results come back in order
    and the first failure is raised."""
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1 or max_parallel <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def write_answers(answers: dict, out_dir: str, before=()) -> None:
    """Write each named answer to ``out_dir/answers/<name>`` as concurrent jobs.

    ``answers`` maps a name to a DataFrame, or to a zero-argument callable that
    builds one (for answers that read a table another action writes first).
    ``before`` are extra independent actions run in the same pool."""

    def write(name, answer):
        df = answer() if callable(answer) else answer
        df.write.parquet(f"{out_dir}/answers/{name}")

    run_concurrently(list(before) + [(lambda n=n, a=a: write(n, a)) for n, a in answers.items()])


def answer_counts(spark: SparkSession, out_dir: str, names):
    """One row per written answer, in the order of ``names``: ``query_name, n_rows``."""
    from pyspark.sql import functions as F

    counts = None
    for name in names:
        c = spark.read.parquet(f"{out_dir}/answers/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("query_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
