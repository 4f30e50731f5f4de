"""Render inline SVG charts and HTML tables from small aggregated datasets. Every mark has a tooltip."""

from collections.abc import Iterable, Sequence
from datetime import date
from html import escape, unescape

from pyspark.sql import Row

LEFT, TOP, WIDTH, HEIGHT = 150, 16, 520, 300
ROW_HEIGHT, LEGEND_HEIGHT = 32, 18


def _format_value(value: object) -> str:
    if isinstance(value, float):
        return f"{value:,.2f}"
    return (
        ""
        if value is None
        else escape(f"{value:,}" if isinstance(value, int) else str(value))
    )


def _render_text(x: float, y: float, value: object, anchor: str = "middle") -> str:
    return f'<text x="{x:.1f}" y="{y + 4:.1f}" text-anchor="{anchor}">{_format_value(value)}</text>'


def _mark(shape: str, css_class: str, tooltip: str = "", **geometry: float) -> str:
    attributes = " ".join(f'{name}="{value:.2f}"' for name, value in geometry.items())
    return f'<{shape} class="{css_class}" {attributes}><title>{escape(tooltip)}</title></{shape}>'


def _render_svg(parts: Iterable[str], height: float) -> str:
    return f'<svg role="img" viewBox="0 0 {LEFT + WIDTH + 90} {TOP + height + 48}">{"".join(parts)}</svg>'


def _render_x_axis(title: str, x_max: float, height: float) -> list[str]:
    parts = [_render_text(LEFT + WIDTH / 2, TOP + height + 36, title)]
    for tick in range(5):
        x = LEFT + WIDTH * tick / 4
        parts.append(_mark("line", "grid", x1=x, x2=x, y1=TOP, y2=TOP + height))
        parts.append(_render_text(x, TOP + height + 14, x_max * tick / 4))
    return parts


def _render_y_axis(title: str, y_max: float) -> list[str]:
    parts = [_render_text(0, TOP + HEIGHT / 2, title, "start")]
    for tick in range(5):
        y = TOP + HEIGHT * (1 - tick / 4)
        parts.append(_mark("line", "grid", x1=LEFT, x2=LEFT + WIDTH, y1=y, y2=y))
        parts.append(_render_text(LEFT - 8, y, y_max * tick / 4, "end"))
    return parts


def render_bar_chart(shares: Sequence[tuple[str, int, float]]) -> str:
    """Render one horizontal bar per (label, count, percent) tuple."""
    max_percent = max(percent for _, _, percent in shares)
    parts = []
    for index, (label, count, percent) in enumerate(shares):
        y = TOP + ROW_HEIGHT * (index + 0.5)
        length = WIDTH * percent / max_percent
        parts += [
            _render_text(LEFT - 8, y, label, "end"),
            _mark(
                "rect",
                "first",
                f"{label}: {count:,} products",
                x=LEFT,
                y=y - 9,
                width=length,
                height=18,
                rx=4,
            ),
            _render_text(LEFT + length + 8, y, f"{percent:.1f}%", "start"),
        ]
    return _render_svg(parts, ROW_HEIGHT * (len(shares) - 1))


def render_box_plot(groups: Sequence[Row], title: str) -> str:
    """Render a box with whiskers, a median line and a mean marker for each row of summary statistics."""
    x_max = max(max(group.whisker_high, group.mean) for group in groups) or 1.0
    parts = _render_x_axis(title, x_max, ROW_HEIGHT * len(groups))
    for index, group in enumerate(groups):
        y = TOP + ROW_HEIGHT * (index + 0.5)
        low, q1, median, q3, high, mean = (
            LEFT + WIDTH * group[name] / x_max
            for name in ("whisker_low", "q1", "median", "q3", "whisker_high", "mean")
        )
        parts += [
            _render_text(LEFT - 8, y, group.brand_origin, "end"),
            _mark("line", "ink", x1=low, x2=high, y1=y, y2=y),
            _mark(
                "rect",
                "first",
                f"median {group.median:.2f}",
                x=q1,
                y=y - 9,
                width=q3 - q1,
                height=18,
                rx=4,
            ),
            _mark("line", "ink", x1=median, x2=median, y1=y - 9, y2=y + 9),
            _mark("circle", "second", f"mean {group.mean:.2f}", cx=mean, cy=y, r=5),
        ]
    return _render_svg(parts, ROW_HEIGHT * len(groups))


def _format_tooltip(product: Row) -> str:
    """Format a product's brand and name, followed by its other fields, one per line."""
    values = {
        name: value
        for name, value in product.asDict().items()
        if name not in ("name", "brand")
    }
    lines = (
        f"{name.replace('_', ' ')}: {unescape(_format_value(value))}"
        for name, value in values.items()
    )
    return "\n".join([f"{product.brand} {product.name}", *lines])


def render_density_heatmap(
    cells: Sequence[Row],
    bins: int,
    x_axis: tuple[str, float],
    y_axis: tuple[str, float],
    diagonal: bool,
    marked: Sequence[tuple[float, float, Row]] = (),
) -> str:
    """Render a heatmap of (column, row, n, example) cells, where darker cells contain more products.

    Each product in `marked` gets a numbered marker at its (x, y) position and a legend entry below the axis.
    """
    parts = [*_render_x_axis(*x_axis, HEIGHT), *_render_y_axis(*y_axis)]
    max_count = max(cell.n for cell in cells)
    size = {"width": WIDTH / bins, "height": HEIGHT / bins}
    for cell in cells:
        top_left = {
            "x": LEFT + size["width"] * cell.column,
            "y": TOP + HEIGHT - size["height"] * (cell.row + 1),
        }
        tooltip = (
            "" if cell.n == 1 else f"{cell.n:,} products, such as "
        ) + _format_tooltip(cell.example)
        parts.append(
            _mark(
                "rect",
                "first",
                tooltip,
                opacity=0.3 + 0.7 * (cell.n / max_count) ** 0.5,
                **top_left,
                **size,
            )
        )
    if diagonal:
        parts.append(
            _mark(
                "line",
                "ink",
                "equal prices",
                x1=LEFT,
                y1=TOP + HEIGHT,
                x2=LEFT + WIDTH,
                y2=TOP,
            )
        )
    for index, (x_value, y_value, product) in enumerate(marked, start=1):
        x = LEFT + WIDTH * x_value / (x_axis[1] or 1.0)
        y = TOP + HEIGHT * (1 - y_value / y_axis[1])
        legend_y = TOP + HEIGHT + 40 + LEGEND_HEIGHT * index
        parts += [
            _mark("circle", "second", _format_tooltip(product), cx=x, cy=y, r=6),
            _render_text(x, y - 14, index),
            _mark("circle", "second", cx=LEFT, cy=legend_y, r=5),
            _render_text(
                LEFT + 12, legend_y, f"{index}. {product.brand} {product.name}", "start"
            ),
        ]
    return _render_svg(parts, HEIGHT + LEGEND_HEIGHT * len(marked))


def render_line_chart(series: dict[str, list[tuple[date, float]]], title: str) -> str:
    """Render up to two time series on a shared y-axis, with a legend."""
    days, values = zip(*(point for points in series.values() for point in points))
    start = min(days)
    span_days = max((max(days) - min(days)).days, 1)
    y_max = 1.1 * max(values) or 1.0
    label_y = TOP + HEIGHT + 14
    parts = [
        *_render_y_axis(title, y_max),
        _render_text(LEFT, label_y, start),
        _render_text(LEFT + WIDTH, label_y, max(days)),
    ]
    for index, ((name, points), css_class) in enumerate(
        zip(series.items(), ("first", "second"))
    ):
        coords = [
            (
                LEFT + WIDTH * (day - start).days / span_days,
                TOP + HEIGHT * (1 - value / y_max),
            )
            for day, value in points
        ]
        path = " ".join(f"{x:.1f},{y:.1f}" for x, y in coords)
        parts.append(f'<polyline class="{css_class}" points="{path}"/>')
        for (x, y), (day, value) in zip(coords, points):
            parts.append(
                _mark(
                    "circle", css_class, f"{name}, {day}: {value:.3f}", cx=x, cy=y, r=4
                )
            )
        y = TOP + 20 * index
        parts += [
            _mark("circle", css_class, cx=LEFT + WIDTH + 24, cy=y, r=5),
            _render_text(LEFT + WIDTH + 34, y, name, "start"),
        ]
    return _render_svg(parts, HEIGHT)


def table(rows: Sequence[Row], caption: str) -> str:
    """Render the rows as a collapsible HTML table."""
    header = "".join(
        f"<th>{escape(name.replace('_', ' '))}</th>" for name in rows[0].asDict()
    )
    body = "".join(
        "<tr>" + "".join(f"<td>{_format_value(value)}</td>" for value in row) + "</tr>"
        for row in rows
    )
    return f"<details><summary>{escape(caption)}</summary><table><tr>{header}</tr>{body}</table></details>"
