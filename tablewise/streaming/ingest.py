"""Continuous typed ingest of the raw placement and sale feeds.

Each feed is read as a stream of parquet files with its declared schema. Every
micro-batch is marked once: rows whose date text parses (or is NULL) are typed,
and rows whose non-NULL text is no real date are set aside with the raw text.
The batch is written through the exactly-once batch sink of
:mod:`tablewise.streaming.sinks` as one write, partitioned by outcome, so the
feed is read once per batch. The query checkpoint keeps progress, so a stopped
job resumes where it stopped. Late rows are ordinary rows here: nothing is
dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType

from tablewise.functions.dates import order_date, sale_date
from tablewise.operators import quarantine as qu
from tablewise.sources.schemas import SCHEMAS
from tablewise.sources.tables import stream_table
from tablewise.streaming.sinks import write_batch
from tablewise.workspace import new_run_dir

# Per feed: the date text column, its parser and the typed column order.
FEEDS = {
    "place": ("order_date", order_date, ["cid", "oid", "order_date", "received_at"]),
    "serves": ("date_sold", sale_date, ["restID", "foodID", "date_sold", "logged_at"]),
}


def _schema(feed: str):
    text, _, _ = FEEDS[feed]
    return qu.marked_schema(SCHEMAS[feed], text, DateType(), partitions=[("batch", IntegerType())])


def start_ingest(spark: SparkSession, source_root: str, feed: str, out_dir: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start ingesting ``feed`` ('place' or 'serves') from ``source_root`` into
    ``out_dir/rows``; returns the streaming query. Read the result with
    :func:`typed_rows` and :func:`quarantined_rows`.

    ``trigger`` defaults to ``{"availableNow": True}``: process everything that
    has arrived, then stop; run it again later to pick up new files."""
    text, parse, columns = FEEDS[feed]

    def sink(batch: DataFrame, batch_id: int) -> None:
        marked = qu.mark(batch.select(*columns), text, parse(text))
        write_batch(marked, f"{out_dir}/rows", batch_id, partition_by=["outcome"])

    stream = stream_table(spark, source_root, feed, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def typed_rows(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """The typed table written by :func:`start_ingest`."""
    return qu.read_typed(spark, f"{out_dir}/rows", _schema(feed), FEEDS[feed][2])


def quarantined_rows(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """Rows :func:`start_ingest` set aside, with their raw date text."""
    text, _, columns = FEEDS[feed]
    return qu.read_quarantine(spark, f"{out_dir}/rows", _schema(feed), text, columns)


def ingest(spark: SparkSession, source_root: str, feed: str, out_dir: str,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest everything available now and return the typed table."""
    start_ingest(spark, source_root, feed, out_dir,
                 max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return typed_rows(spark, out_dir, feed)


def place_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed order placements, ingested as a stream from ``root``."""
    return ingest(spark, root, "place", out_dir or new_run_dir(spark, "place_stream_ingest"))


def serves_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed dish sales, ingested as a stream from ``root``."""
    return ingest(spark, root, "serves", out_dir or new_run_dir(spark, "serves_stream_ingest"))


# --- reference SQL (DuckDB dialect): the typed rows after the whole feed ------------

PLACE_TYPED_SQL = """
select cid, oid, try_strptime(order_date, '%Y-%m-%d')::date as order_date, received_at
from place
where order_date is null
   or (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and order_date not like '0000%'
       and try_strptime(order_date, '%Y-%m-%d') is not null)
"""

SERVES_TYPED_SQL = """
select restID, foodID, try_strptime(date_sold, '%m/%d/%Y')::date as date_sold, logged_at
from serves
where date_sold is null
   or (regexp_full_match(date_sold, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       and not regexp_full_match(date_sold, '.*/0000')
       and try_strptime(date_sold, '%m/%d/%Y') is not null)
"""
