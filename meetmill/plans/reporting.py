"""Reports and exports."""

import html

from pyspark.sql import DataFrame, Row

from meetmill.operators import reports
from meetmill.operators.listing import newest_calls, newest_first
from meetmill.sources import exports
from meetmill.sources.datasets import save_json
from meetmill.sources.filesystem import Location
from meetmill.tables import CallTables

REPORT_FORMATS = ("json", "html", "text")
DEFAULT_EXPORT_LIMIT = 10_000

Grid = list[list[str]]


def write_report(
    tables: CallTables, folder: str, report_format: str = "json"
) -> DataFrame:
    """Save the analytics report in a new folder, and return the saved report.

    The data is always written to ``analytics`` as a single JSON object. The ``html`` and ``text`` formats also write
    a human-readable ``analytics.html`` or ``analytics.txt`` alongside it.
    """
    if report_format not in REPORT_FORMATS:
        raise ValueError(
            f"Cannot write a report as {report_format!r}; choose one of {', '.join(REPORT_FORMATS)}"
        )
    report = save_json(reports.analytics_report(tables), f"{folder}/analytics")
    if report_format == "html":
        Location(report.sparkSession, f"{folder}/analytics.html").create(
            render_html(report.first())
        )
    elif report_format == "text":
        Location(report.sparkSession, f"{folder}/analytics.txt").create(
            render_text(report.first())
        )
    return report


def _section_grids(report: Row) -> dict[str, Grid]:
    """Map each section heading to a grid containing a header row and formatted data rows."""

    def format_cell(value: object) -> str:
        return (
            "-"
            if value is None
            else (
                f"{value:.1f}"
                if isinstance(value, float)
                else " ".join(str(value).split())
            )
        )

    def build_grid(rows: list[Row]) -> Grid:
        return (
            [
                list(rows[0].asDict()),
                *([format_cell(value) for value in row] for row in rows),
            ]
            if rows
            else []
        )

    return {
        name.replace("_", " ").capitalize(): build_grid(
            section if isinstance(section, list) else [section]
        )
        for name, section in report.asDict().items()
    }


def render_text(report: Row) -> str:
    sections = []
    for heading, grid in _section_grids(report).items():
        widths = [max(map(len, column)) for column in zip(*grid)]
        lines = ("  ".join(map(str.ljust, row, widths)).rstrip() for row in grid)
        sections.append("\n".join([heading, "-" * len(heading), *lines]))
    return "\n\n".join(sections) + "\n"


def render_html(report: Row) -> str:
    def render_row(cells: list[str], tag: str) -> str:
        return (
            "<tr>"
            + "".join(f"<{tag}>{html.escape(cell)}</{tag}>" for cell in cells)
            + "</tr>"
        )

    lines = [
        '<!doctype html><meta charset="utf-8"><title>Call analytics</title>',
        "<style>body{font-family:sans-serif}th,td{padding:.2em 1em;text-align:left}</style>",
    ]
    for heading, grid in _section_grids(report).items():
        rows = (
            render_row(cells, "td" if row_index else "th")
            for row_index, cells in enumerate(grid)
        )
        lines += [f"<h2>{heading}</h2>", "<table>", *rows, "</table>"]
    return "\n".join(lines) + "\n"


def export_calls(
    calls: DataFrame,
    path: str,
    file_format: str,
    limit: int | None = DEFAULT_EXPORT_LIMIT,
) -> DataFrame:
    """Export the latest ``limit`` calls of any status, newest first, then read back and return the export.

    If ``limit`` is None, all calls are exported in storage order, which avoids a shuffle.
    """
    exports.check_format(file_format)
    selected_calls = (
        calls if limit is None else newest_calls(calls, limit).orderBy(*newest_first())
    )
    exports.write_export(selected_calls, path, file_format)
    return exports.read_export(calls.sparkSession, path, file_format)
