from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from tablewise.streaming import ingest
from tests.compare import assert_same, duck


def _feed(src_root: str, table: str, order_col: str, dest_root: str, parts: int) -> list:
    """Split ``table`` in arrival order into ``parts`` files; return them unwritten
    as (path, arrow table) pairs so a test can deliver them in steps."""
    t = pq.read_table(f"{src_root}/{table}.parquet").sort_by(order_col)
    os.makedirs(f"{dest_root}/{table}.parquet", exist_ok=True)
    step = -(-t.num_rows // parts)
    return [(f"{dest_root}/{table}.parquet/part-{i:03d}.parquet", t.slice(i * step, step))
            for i in range(parts)]


def _deliver(files) -> None:
    for path, tbl in files:
        pq.write_table(tbl, path)


def _forget_last_commit(out_dir: str) -> None:
    """Make the checkpoint look as if the job died after writing its last batch
    but before committing it, so the restart replays that batch."""
    commits = sorted(glob.glob(f"{out_dir}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("feed,order_col,sql", [
    ("place", "received_at", ingest.PLACE_TYPED_SQL),
    ("serves", "logged_at", ingest.SERVES_TYPED_SQL),
])
def test_ingest_survives_restarts_and_replays(spark, sf_small, tmp_out, feed, order_col, sql):
    files = _feed(sf_small, feed, order_col, f"{tmp_out}/src", 4)
    out = f"{tmp_out}/out"
    _deliver(files[:2])
    ingest.start_ingest(spark, f"{tmp_out}/src", feed, out, max_files_per_trigger=1).awaitTermination()
    _forget_last_commit(out)
    _deliver(files[2:])
    ingest.start_ingest(spark, f"{tmp_out}/src", feed, out, max_files_per_trigger=1).awaitTermination()
    typed = ingest.typed_rows(spark, out, feed)
    n = assert_same(typed, duck(sf_small), sql)
    bad = ingest.quarantined_rows(spark, out, feed)
    total = pq.read_metadata(f"{sf_small}/{feed}.parquet").num_rows
    assert n + bad.count() == total
