"""Render the seasonal report as one SVG chart per disease and region, using Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_add,
    datediff,
    floor,
    format_string,
    greatest,
    least,
    lit,
    log10,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from epitally.analytics.report import COVID
from epitally.functions.measures import count_label
from epitally.functions.weeks import month_starts, quarter_label
from epitally.operators.series import pack_series
from epitally.study import STUDY, Study

WIDTH, HEIGHT = 960, 420
LEFT, RIGHT, TOP, BOTTOM = 100, 920, 64, 380
GRID_STEPS = 4

_HEADER = f"""<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {WIDTH} {HEIGHT}" role="img"><style>
svg {{ --surface: #fcfcfb; --ink: #0b0b0b; --label: #52514e; --grid: #e1e0d9; --winter: #2a78d6; --summer: #eb6834 }}
@media (prefers-color-scheme: dark) {{
svg {{ --surface: #1a1a19; --ink: #ffffff; --label: #c3c2b7; --grid: #2c2c2a; --winter: #3987e5; --summer: #d95926 }}
}}
svg {{ background: var(--surface); font: 12px sans-serif }}
text {{ fill: var(--label); text-anchor: middle }}
text.heading {{ fill: var(--ink); font-size: 16px; text-anchor: start }}
text.count {{ text-anchor: end }}
line {{ stroke: var(--grid) }}
rect {{ fill: var(--label); opacity: 0.15 }}
rect.winter {{ fill: var(--winter) }}
rect.summer {{ fill: var(--summer) }}
polyline {{ fill: none; stroke: var(--ink); stroke-width: 2; stroke-linejoin: round }}
circle {{ fill: var(--ink); stroke: transparent; stroke-width: 12 }}
circle:hover {{ r: 4px }}
</style>"""


def render_seasonal_charts(
    report: DataFrame, regions: DataFrame, seasons: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Return one row per series in the report, with its ``title``, ``n_weeks`` and rendered ``svg``.

    Each chart plots the weekly values over shaded season bands, with a tooltip for each week. A week split
    at the year boundary is merged into one point, since its two parts would look like a dip.
    """
    series_keys = ["disease", "region_key"]
    weekly = (
        report.select(*series_keys, "week_id", "week_start", "value")
        .repartition(*series_keys)
        .distinct()
        .groupBy(*series_keys, "week_start")
        .agg(F.sum("value").alias("value"))
    )
    metric_label = when(col("disease") == COVID, "new COVID-19 cases").otherwise(
        "visits for influenza-like illness"
    )
    region_label = coalesce("region_name", format_string("Region %d", "region_key"))
    intervals = seasons.select(
        sort_array(collect_list(struct("season_start", "season_end", "season")))
    )
    chart_data = (
        pack_series(weekly, series_keys, "week_start", "value")
        .join(regions.select("region_key", "region_name"), "region_key", "left")
        .withColumns(
            {
                "title": format_string("%s: weekly %s", region_label, metric_label),
                "first_day": least(
                    lit(study.first_day), array_min("points.week_start")
                ),
                "last_day": greatest(
                    lit(study.last_day), date_add(array_max("points.week_start"), 1)
                ),
                "grid_step": _grid_step(array_max("points.value")),
                "seasons": intervals.scalar(),
            }
        )
    )
    heading = format_string(
        f'<text class="heading" x="{LEFT}" y="28">%s</text>', _escape_xml(col("title"))
    )
    svg = concat_ws(
        "\n",
        lit(_HEADER),
        heading,
        _render_season_bands(),
        _render_gridlines(),
        _render_month_axis(),
        _render_line(),
        _render_markers(),
        lit("</svg>"),
    )
    return chart_data.select(
        *series_keys, "title", size("points").alias("n_weeks"), svg.alias("svg")
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        text = replace(text, lit(character), lit(entity))
    return text


def _grid_step(peak: Column) -> Column:
    """Return the smallest step in the sequence 1, 2, 5, 10, 20, ... for which the grid covers ``peak``."""
    min_step = greatest(peak / GRID_STEPS, lit(1.0))
    magnitude = F.pow(lit(10), floor(log10(min_step)))
    return coalesce(
        *[
            when(magnitude * factor >= min_step, magnitude * factor)
            for factor in (1, 2, 5, 10)
        ]
    )


def _x_position(day: Column) -> Column:
    return LEFT + (RIGHT - LEFT) * (
        datediff(day, "first_day") / datediff("last_day", "first_day")
    )


def _y_position(value: Column) -> Column:
    return BOTTOM - (BOTTOM - TOP) * (value / (col("grid_step") * GRID_STEPS))


def _render_season_bands() -> Column:
    def render_band(season: Column) -> Column:
        left = _x_position(greatest(season["season_start"], col("first_day")))
        right = _x_position(least(season["season_end"], col("last_day")))
        label = _escape_xml(season["season"])
        rect_fmt = f'<rect class="%s" x="%.1f" y="{TOP}" width="%.1f" height="{BOTTOM - TOP}"/>'
        label_fmt = f'<text x="%.1f" y="{TOP - 6}">%s</text>'
        return when(
            left < right,
            format_string(
                rect_fmt + label_fmt,
                label,
                left,
                right - left,
                (left + right) / 2,
                label,
            ),
        )

    return transform("seasons", render_band)


def _render_gridlines() -> Column:
    def render_gridline(index: Column) -> Column:
        value = index * col("grid_step")
        line_fmt = f'<line x1="{LEFT}" x2="{RIGHT}" y1="%1$.1f" y2="%1$.1f"/>'
        label_fmt = f'<text class="count" x="{LEFT - 8}" y="%1$.1f" dy="4">%2$s</text>'
        return format_string(
            line_fmt + label_fmt, _y_position(value), count_label(value)
        )

    return transform(sequence(lit(0), lit(GRID_STEPS)), render_gridline)


def _render_month_axis() -> Column:
    tick_fmt = f'<line x1="%1$.1f" x2="%1$.1f" y1="{BOTTOM}" y2="{BOTTOM + 5}"/>'
    label_fmt = f'<text x="%1$.1f" y="{BOTTOM + 20}">%2$s</text>'
    return transform(
        month_starts("first_day", "last_day"),
        lambda month: format_string(
            tick_fmt + label_fmt, _x_position(month), quarter_label(month)
        ),
    )


def _render_line() -> Column:
    vertices = transform(
        "points",
        lambda point: format_string(
            "%.1f,%.1f", _x_position(point["week_start"]), _y_position(point["value"])
        ),
    )
    return format_string('<polyline points="%s"/>', array_join(vertices, " "))


def _render_markers() -> Column:
    def render_marker(point: Column) -> Column:
        start, value = point["week_start"], point["value"]
        marker_fmt = (
            '<circle cx="%.1f" cy="%.1f" r="1.5"><title>Week of %s: %s</title></circle>'
        )
        return format_string(
            marker_fmt,
            _x_position(start),
            _y_position(value),
            start.cast("string"),
            count_label(value),
        )

    return transform("points", render_marker)
