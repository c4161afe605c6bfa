"""Test that every job with a reference SQL query matches DuckDB, given only the tables that the query references."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from reelrank.cli import jobs
from tests.comparing import assert_matches_sql, get_reference_sql
from tests.conftest import FORCE_DISTRIBUTED_CONF

CASES = {
    "typical": ("small_dir", {}),
    "odd_without_broadcasts": ("odd_dir", FORCE_DISTRIBUTED_CONF),
}


def link_referenced_tables(sql, source_dir, target_dir):
    """Symlink the tables referenced by ``sql`` from ``source_dir`` into ``target_dir``."""
    for table in Path(source_dir).resolve().glob("*.parquet"):
        if re.search(rf"\b{table.stem}\b", sql):
            (target_dir / table.name).symlink_to(table)
    return str(target_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Run the selected comparisons concurrently, because a single job on tiny tables leaves most cores idle."""

    def compare(job, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(job(session, data_dir), get_reference_sql(job), data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for params in selected_params:
            fixture_name, conf = CASES[params["case"]]
            source_dir = request.getfixturevalue(fixture_name)
            data_dir = link_referenced_tables(
                get_reference_sql(params["job"]),
                source_dir,
                tmp_path_factory.mktemp("named"),
            )
            futures[params["job"], params["case"]] = pool.submit(
                compare, params["job"], data_dir, conf
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize(
    "job", [job for job in jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, job, case):
    comparisons[job, case].result()
