"""HTML rendering for the report.

Page size is independent of catalogue size: Spark bins the per-product sections into a fixed grid and
selects their top rows. The full data is stored in tables alongside the page.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scentlake.defaults import MARKET_CURRENCIES
from scentlake.functions.parsing import RATING_SCALE
from scentlake.reporting import charts
from scentlake.schemas import PRODUCT_KEY

NUM_BINS = 40
MAX_LISTED_PRODUCTS = 10
AXIS_HEADROOM = 1.1

_STYLE = """
:root { color-scheme: light dark; --surface: #fcfcfb; --ink: #0b0b0b; --quiet: #52514e; --grid: #e6e5e1;
        --first: #2a78d6; --second: #eb6834; }
@media (prefers-color-scheme: dark) {
  :root { --surface: #1a1a19; --ink: #ffffff; --quiet: #c3c2b7; --grid: #383835; --first: #3987e5; --second: #d95926; }
}
body { background: var(--surface); color: var(--ink); font: 15px/1.5 system-ui, sans-serif;
       max-width: 50rem; margin: 2rem auto; padding: 0 1rem; }
section { border-top: 1px solid var(--grid); margin-top: 2rem; }
p, dt, summary { color: var(--quiet); }
dl { display: flex; gap: 3rem; }
dd { font-size: 2rem; margin: 0; }
th, td { padding: 0.15rem 0.6rem; text-align: right; font-variant-numeric: tabular-nums; }
text { fill: var(--quiet); font-size: 12px; }
.grid { stroke: var(--grid); }
.ink { stroke: var(--ink); }
.first { color: var(--first); }
.second { color: var(--second); }
rect, circle { fill: currentColor; stroke: var(--surface); }
rect:hover, circle:hover { stroke: var(--ink); }
polyline { fill: none; stroke: currentColor; stroke-width: 2; }
"""


def parity_axis_max(pairs_df: DataFrame) -> float:
    """Return the upper limit of both parity chart axes: the highest price in either market, plus headroom."""
    return (
        AXIS_HEADROOM
        * pairs_df.agg(F.max(F.greatest("price_eur_usa", "price_eur_uae"))).first()[0]
    )


def _bin_products(
    products_df: DataFrame, x_col: str, x_max: float, y_col: str, y_max: float
) -> list[Row]:
    def bin_index(col_name: str, axis_max: float) -> Column:
        return F.greatest(
            F.least(
                F.floor(F.col(col_name) / (axis_max or 1.0) * NUM_BINS),
                F.lit(NUM_BINS - 1),
            ),
            F.lit(0),
        )

    bins = products_df.groupBy(
        bin_index(x_col, x_max).alias("column"), bin_index(y_col, y_max).alias("row")
    )
    return sorted(
        bins.agg(
            F.count("*").alias("n"),
            F.min(F.struct(*products_df.columns)).alias("example"),
        ).collect()
    )


def _render_price_box_plot(rows: DataFrame) -> str:
    box_stats = sorted(rows.collect())
    return charts.render_box_plot(box_stats, "euros per millilitre") + charts.table(
        box_stats, "Figures"
    )


def _render_parity_chart(rows: DataFrame) -> str:
    axis_max = parity_axis_max(rows)
    bins = _bin_products(rows, "price_eur_uae", axis_max, "price_eur_usa", axis_max)
    largest_gaps = rows.orderBy(F.desc("gap_pct"), *PRODUCT_KEY).take(
        MAX_LISTED_PRODUCTS
    )
    chart = charts.render_density_heatmap(
        bins,
        NUM_BINS,
        ("UAE, euros", axis_max),
        ("USA, euros", axis_max),
        diagonal=True,
    )
    return chart + charts.table(largest_gaps, "Widest gaps")


def _value(rows: DataFrame) -> str:
    top_products = (
        rows.drop("top_three")
        .orderBy(F.desc("value_score"), *PRODUCT_KEY)
        .take(MAX_LISTED_PRODUCTS)
    )
    x_max = AXIS_HEADROOM * top_products[0].value_score
    y_max = float(RATING_SCALE[1])
    bins = _bin_products(rows.drop("top_three"), "value_score", x_max, "rating", y_max)
    top_three = sorted(
        rows.filter("top_three").drop("top_three").collect(),
        key=lambda row: -row.value_score,
    )
    markers = [(row.value_score, row.rating, row) for row in top_three]
    chart = charts.render_density_heatmap(
        bins,
        NUM_BINS,
        ("value score", x_max),
        ("rating", y_max),
        diagonal=False,
        marked=markers,
    )
    return chart + charts.table(top_products, "Best value")


def _render_share_chart(rows: DataFrame, label_col: str) -> str:
    shares = sorted(rows.collect())
    bars = [
        (share[label_col].replace("_", " "), share.n_products, share.share_pct)
        for share in shares
    ]
    return charts.render_bar_chart(bars) + charts.table(shares, "Figures")


def _history(rows: DataFrame) -> str:
    daily_prices = sorted(rows.collect())
    series = {
        market: [
            (row.scrape_date, row.mean_ppm)
            for row in daily_prices
            if row.country == market
        ]
        for market in MARKET_CURRENCIES
    }
    return (
        charts.render_line_chart(series, "euros per ml") if any(series.values()) else ""
    ) + charts.table(daily_prices, "All markets")


# Section name -> (heading, description, render function).
_SECTIONS = {
    "price_box_stats": (
        "Price level by brand origin",
        "Boxes span the middle half of the listings. The line is the median and the dot the mean.",
        _render_price_box_plot,
    ),
    "arbitrage_pairs": (
        "The same product in two markets",
        "Products above the diagonal are cheaper in the UAE. Stronger cells hold more products.",
        _render_parity_chart,
    ),
    "product_value_profile": (
        "Rating against value",
        "The value score is the rating divided by the price per millilitre. Stronger cells hold more products, "
        "and dots mark the three best values.",
        _value,
    ),
    "sentiment_share": (
        "How the community takes to products",
        "Products by the share of votes that love or like them.",
        lambda rows: _render_share_chart(rows, "bucket"),
    ),
    "family_composition": (
        "Scent families",
        "Products by scent family.",
        lambda rows: _render_share_chart(rows, "family"),
    ),
    "price_history": (
        "Recent prices",
        "Each day's mean price per millilitre.",
        _history,
    ),
}


def render_section(name: str, rows: DataFrame) -> str:
    """Render a section as HTML. `rows` must not be empty."""
    heading, description, render = _SECTIONS[name]
    return f'<section id="{name}"><h2>{heading}</h2><p>{description}</p>{render(rows)}</section>\n'


def render_page(
    report_date: date,
    n_products: int,
    n_priced: int,
    n_rated: int,
    sections: Sequence[str],
) -> str:
    """Render a self-contained HTML page with no external resources."""
    title = f"Perfume market report, {report_date}"
    counts = {
        "Products": n_products,
        "Rows with a price": n_priced,
        "Rows with a rating": n_rated,
    }
    tiles = "".join(
        f"<div><dt>{label}</dt><dd>{count:,}</dd></div>"
        for label, count in counts.items()
    )
    return (
        f'<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"/><title>{title}</title>'
        f"<style>{_STYLE}</style></head>\n<body><h1>{title}</h1><dl>{tiles}</dl>\n{''.join(sections)}</body></html>\n"
    )
