"""Test that sketch-based estimates are within tolerance of the exact values."""

import math

import pytest

from reelrank.plans import assessment, common_sql, reports, reports_sql
from tests.comparing import run_query, collect_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_genre_audience_is_within_tolerance(spark, folder):
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(reports.approx_genre_audience(spark, folder))
    }
    exact = {
        row[:3]: row[3] for row in run_query(folder, reports_sql.EXACT_GENRE_AUDIENCE)
    }
    assert estimates == pytest.approx(exact, rel=0.03, abs=1)


def test_approx_error_quantiles_are_within_rank_tolerance(spark, folder):
    scored_sql = f"{common_sql.SCORED_RATINGS} WHERE {common_sql.IS_VALID} AND prediction IS NOT NULL"
    errors = dict(
        run_query(
            folder,
            f"SELECT rating, list_sort(list(abs(rating - prediction))) FROM {scored_sql} GROUP BY 1",
        )
    )
    actual = collect_rows(assessment.approx_error_quantiles(spark, folder))
    assert {row[:3] for row in actual} == {
        (rating, pct, len(errors[rating])) for rating in errors for pct in (50, 90, 99)
    }
    for rating, pct, n_scored, estimate in actual:
        low = math.floor((pct / 100 - 0.001) * n_scored)
        high = math.ceil((pct / 100 + 0.001) * n_scored)
        assert (
            errors[rating][max(low, 1) - 1]
            <= estimate
            <= errors[rating][min(high, n_scored - 1)]
        )
