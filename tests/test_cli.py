from __future__ import annotations

from tablewise import __main__ as cli
from tablewise.jobs import JOBS


def test_jobs_cover_every_domain():
    assert {"dining_avg_price", "market_annual_revenue", "film_largest_cast",
            "place_stream_ingest", "market_load_validate"} <= set(JOBS)


def test_run_writes_the_answer(spark, sf_small, tmp_out):
    assert cli.main(["run", "market_top_products_by_lines", sf_small, "--param", "k=3",
                     "--out", f"{tmp_out}/ans"]) == 0
    rows = spark.read.parquet(f"{tmp_out}/ans").collect()
    assert len(rows) >= 3


def test_every_job_takes_spark_and_a_folder_first():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters.values())
        assert [p.name for p in params[:2]] == ["spark", "root"], name
        assert all(p.default is not inspect.Parameter.empty for p in params[2:]), name
        assert (job.__doc__ or "").strip(), f"{name} has no description"
