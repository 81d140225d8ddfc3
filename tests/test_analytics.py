"""Test summaries, approximate aggregates, listings, reports and SQL access."""

import json
import math
from datetime import date

import pytest

from meetmill.operators import analytics, listing, periods
from meetmill.plans import catalog
from meetmill.plans.reporting import write_report
from meetmill.queries import analytics as queries
from meetmill.queries.common_sql import EXTRACTED_CALLS
from meetmill.queries.reporting import sql_view_query
from meetmill.sources.parquet import read_call_tables, read_calls
from tests.samples import make_call, make_call_tables, make_participants
from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    collect_rows,
    load_duckdb_tables,
)


@pytest.fixture
def three_calls(spark):
    return make_call_tables(
        spark,
        stored_calls=[
            make_call(1, host_name="<Ana>", duration_minutes=10),
            make_call(2, host_name="Bo", duration_minutes=30),
            make_call(3, host_name="Bo", call_date=date(2025, 1, 1)),
        ],
        call_participants=make_participants(1, "Ana", "Bo")
        + make_participants(2, "Bo"),
        call_topics=[
            {"call_id": 1, "title": "Price"},
            {"call_id": 1, "title": "Scope"},
            {"call_id": 2, "title": "Price"},
        ],
    )


def test_weighting_changes_totals_and_top_host(three_calls):
    assert_rows_equal(
        periods.period_summary(three_calls), [(3, 70, 14.0, 2, 2, 0, "<Ana>", "Price")]
    )
    assert_rows_equal(
        periods.period_summary(three_calls, weighted=False),
        [(3, 40, 20.0, 2, 2, 0, "Bo", "Price")],
    )


def test_period_without_topics_returns_a_row_only_when_unweighted(three_calls):
    assert_rows_equal(periods.period_summary(three_calls, date(2025, 1, 1)), [])
    assert_rows_equal(
        periods.period_summary(three_calls, date(2025, 1, 1), weighted=False),
        [(1, None, None, 0, 1, 0, "Bo", None)],
    )


def test_sql_views_and_function_match_dataframe_operators(spark, awkward_dir):
    tables = read_call_tables(spark, awkward_dir)
    catalog.register_tables(tables)
    assert_dataframes_equal(
        spark.table("call_stats"), analytics.monthly_call_stats(tables.calls)
    )
    assert_dataframes_equal(
        spark.table("participant_activity"),
        analytics.participant_activity(tables.calls, tables.participants),
    )
    assert_dataframes_equal(
        spark.table("topic_frequency"),
        analytics.topic_frequency(tables.calls, tables.topics),
    )
    assert_dataframes_equal(
        catalog.run_sql(spark, "SELECT * FROM calls_summary(NULL, NULL)"),
        periods.period_summary(tables),
    )
    assert (
        catalog.first_row(spark, "SELECT id FROM calls WHERE id = :id", {"id": 404})
        is None
    )


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    assert sql_view_query(spark, awkward_dir, domain="x' OR '1' = '1").isEmpty()


def test_statistics_can_be_filtered_by_host_or_company(three_calls):
    assert_rows_equal(
        analytics.host_statistics(three_calls.calls, "Bo").select(
            "total_calls", "total_duration"
        ),
        [(2, 30)],
    )
    assert analytics.company_statistics(three_calls.calls, "unknown.example").isEmpty()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_approx_monthly_reach_is_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact = load_duckdb_tables(input_dir).execute(f"""
        SELECT coalesce(month, 'all'), count(DISTINCT id), count(DISTINCT host_name), count(DISTINCT company_domain),
               count(DISTINCT name)
        FROM (SELECT *, strftime(call_date, '%Y-%m') AS month FROM {EXTRACTED_CALLS})
        LEFT JOIN call_participants ON id = call_id GROUP BY ROLLUP (month)""")
    estimates = collect_rows(queries.approx_monthly_reach(spark, input_dir))
    for actual, expected in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.03
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = load_duckdb_tables(data_dir).execute(
        f"""
        SELECT company_domain, list_sort(list(duration_minutes)) FROM {EXTRACTED_CALLS}
        WHERE company_domain IS NOT NULL AND duration_minutes IS NOT NULL GROUP BY ALL"""
    )
    estimates = collect_rows(queries.approx_duration_percentiles(spark, data_dir))
    for (domain, count, *values), (expected_domain, durations) in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert (domain, count) == (expected_domain, len(durations))
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert (
                value
                in durations[
                    max(math.floor((quantile - 0.01) * count) - 1, 0) : math.ceil(
                        (quantile + 0.01) * count
                    )
                ]
            )


def test_pagination_and_limits_break_date_ties_by_id(spark, awkward_dir):
    calls = read_calls(spark, awkward_dir).select("id", "call_date")
    ordered = sorted(collect_rows(calls), key=lambda row: (-row[1].toordinal(), row[0]))
    for limit in (0, 1, 6, 7, len(ordered), 100):
        assert_rows_equal(listing.newest_calls(calls, limit), ordered[:limit])
    assert (
        collect_rows(listing.calls_after(calls, ordered[5][1], ordered[5][0], 2))
        == ordered[6:8]
    )
    expected = [
        (rank, offset, *ordered[rank - 1])
        for rank, offset in [(6, 5), (7, 5), (8, 5), (9, 8)]
    ]
    assert (
        collect_rows(listing.list_calls(calls, offset=5, page_size=3, pages=2))
        == expected
    )
    assert listing.call_by_id(calls, -9).count() == 1


def test_report_formats(three_calls, tmp_path):
    write_report(three_calls, str(tmp_path / "a"), "html")
    write_report(three_calls, str(tmp_path / "b"), "text")
    [json_path] = (tmp_path / "a" / "analytics").glob("*.json")
    assert [
        host["host_name"] for host in json.loads(json_path.read_text())["top_hosts"]
    ] == ["Bo", "<Ana>"]
    assert "<td>&lt;Ana&gt;</td>" in (tmp_path / "a" / "analytics.html").read_text()
    assert (
        "Top hosts\n---------\nplace  host_name"
        in (tmp_path / "b" / "analytics.txt").read_text()
    )
    with pytest.raises(ValueError, match="pdf"):
        write_report(three_calls, str(tmp_path / "c"), "pdf")
