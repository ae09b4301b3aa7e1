"""Shared helpers for the ``*_sql`` modules, which hold DuckDB reference queries for the corresponding Spark jobs.

The queries define their own constants and use the simplest implementation, so that tests can validate the Spark
jobs against them. No job executes them.
"""

from collections.abc import Iterable

CLASSES = ("lower", "middle", "upper")
IS_CLASS = f"label IN {CLASSES}"
LABEL_INDEX = (
    "CASE label WHEN 'lower' THEN 0 WHEN 'middle' THEN 1 WHEN 'upper' THEN 2 END"
)

CAPITAL_COLUMNS = ("capital_gain", "capital_loss", "net_capital_asset")
HIGH_CARDINALITY_COLUMNS = (
    "occupation",
    "workclass",
    "education",
    "native_country",
    "race",
)
LOW_CARDINALITY_COLUMNS = ("relationship", "marital_status", "sex", "interview_mode")

BOTH_SPLITS = """
SELECT 'train' AS split, * FROM survey_train UNION ALL BY NAME SELECT 'test' AS split, * FROM survey_test
"""

CAPITAL_RATIOS = """capital_gain / nullif(capital_loss + 1, 0) AS capital_ratio,
    capital_gain / nullif(hours_per_week::DOUBLE + 1, 0) AS capital_per_hour"""

LATEST_MESSAGES = """
SELECT * FROM survey_feed WHERE bag_id IS NOT NULL AND person_idx IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bag_id, person_idx ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1
"""

QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"
SUMMARY_STATISTICS = f"""count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    {QUARTILES}, max(value) AS max_value"""


def render_each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    """Render the template for each item and join the results. ``{0}`` is the item and ``{1}`` is its index."""
    return separator.join(
        template.format(item, index) for index, item in enumerate(items)
    )


def unpivot_sql(source: str, columns: Iterable[str], value_type: str = "DOUBLE") -> str:
    """Return SQL that unpivots ``columns`` into ``feature`` and ``value``, keeping all source columns."""
    return render_each(
        f"SELECT *, '{{0}}' AS feature, {{0}}::{value_type} AS value FROM {source}",
        columns,
        " UNION ALL ",
    )


def largest(a: str = "p0", b: str = "p1", c: str = "p2") -> str:
    """Return SQL for the argmax of three expressions. Ties resolve to the lowest index."""
    return (
        f"CASE WHEN {a} >= {b} AND {a} >= {c} THEN 0 WHEN {b} >= {c} THEN 1 ELSE 2 END"
    )


def log1p(value: str) -> str:
    return f"CASE WHEN {value} > -1 THEN ln(1 + {value}) END"
