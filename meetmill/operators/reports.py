"""Build the analytics report as a single nested row, along with its flattened metrics and chart series."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from meetmill.operators import analytics
from meetmill.operators.common import union_all
from meetmill.tables import CallTables

# Maps each ranked report section to its label column.
SECTION_LABELS = {
    "top_hosts": "host_name",
    "monthly_activity": "month",
    "top_topics": "title",
    "top_participants": "name",
}


def _sections(tables: CallTables) -> dict[str, DataFrame]:
    calls = tables.calls
    return {
        "basic_stats": analytics.basic_stats(calls),
        "top_hosts": analytics.top_hosts(calls),
        "monthly_activity": analytics.monthly_activity(calls),
        "top_topics": analytics.top_topics(calls, tables.topics),
        "duration_distribution": analytics.duration_distribution(calls),
        "top_participants": analytics.top_participants(calls, tables.participants),
    }


def analytics_report(tables: CallTables) -> DataFrame:
    """Return one row with a column per section: a struct for single-row sections, a rank-ordered array for rankings."""
    sections = _sections(tables)
    section_rows = union_all(
        section.selectExpr(f"struct(*) AS {name}") for name, section in sections.items()
    )
    # Every section is one row or a short ranking, so the collected arrays stay bounded regardless of input size.
    ranking_template = (
        "array_sort(collect_list({0}), (a, b) -> a.place - b.place) AS {0}"
    )
    single_row_template = "any_value({0}, true) AS {0}"
    return section_rows.selectExpr(
        *(
            (
                ranking_template if name in SECTION_LABELS else single_row_template
            ).format(name)
            for name in sections
        )
    )


def _metrics_sql(section: StructField) -> str:
    """Build SQL that flattens a section into an array with one metric per row and numeric column."""
    name = section.name
    label_column = SECTION_LABELS.get(section.name)
    if label_column:
        rows_sql, columns, rank_sql, label_sql = (
            name,
            section.dataType.elementType.names,
            "row.place",
            f"string(row.{label_column})",
        )
    else:
        rows_sql, columns, rank_sql, label_sql = (
            f"array({name})",
            section.dataType.names,
            "1",
            "string(NULL)",
        )
    metrics = (column for column in columns if column not in ("place", label_column))
    structs_sql = ", ".join(
        f"('{name}', int({rank_sql}), '{metric}', {label_sql}, double(row.{metric}))"
        for metric in metrics
    )
    return f"flatten(transform({rows_sql}, row -> array({structs_sql})))"


def report_metrics(report: DataFrame) -> DataFrame:
    """Unpivot a report into one row per section, rank and metric."""
    arrays_sql = ", ".join(map(_metrics_sql, report.schema))
    return report.selectExpr(
        f"inline(concat({arrays_sql})) AS (section, place, metric, label, value)"
    )


def dashboard_series(calls: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the headline metrics and the series for the monthly, host, topic and duration charts."""

    def unpivot_series(series: str, df: DataFrame, *columns: str) -> DataFrame:
        stack_args = ", ".join(
            f"{position}, '{column}', {column}"
            for position, column in enumerate(columns, start=1)
        )
        return df.selectExpr(
            f"'{series}' AS series",
            f"stack({len(columns)}, {stack_args}) AS (place, label, value)",
        )

    def select_series(
        series: str, ranking: DataFrame, label_column: str, value_column: str
    ) -> DataFrame:
        return ranking.selectExpr(
            f"'{series}' AS series",
            "place",
            f"string({label_column}) AS label",
            f"{value_column} AS value",
        )

    headline_columns = (
        "total_calls",
        "total_duration",
        "unique_participants",
        "unique_hosts",
    )
    return union_all(
        [
            unpivot_series("headline", analytics.basic_stats(calls), *headline_columns),
            select_series(
                "monthly", analytics.monthly_activity(calls), "month", "call_count"
            ),
            select_series(
                "hosts", analytics.top_hosts(calls), "host_name", "call_count"
            ),
            select_series(
                "topics", analytics.top_topics(calls, topics), "title", "frequency"
            ),
            unpivot_series(
                "duration",
                analytics.duration_distribution(calls),
                "short_calls",
                "medium_calls",
                "long_calls",
            ),
        ]
    )
