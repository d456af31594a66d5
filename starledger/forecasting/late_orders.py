"""Predict the risk that an order misses its promised date, using only features known at order entry.

The model is a weight-of-evidence scorecard. Each feature is split into a few bins, a bin's weight is its log-odds of
being late minus the overall log-odds, and an order's score sums the weights of its bins. Training uses integer counts
from a single pass, so it is exact and deterministic at any scale, and a planner can read the model as a table.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, ln

from starledger.functions.labels import map_code, fill_unmapped
from starledger.functions.numbers import or_zero, ratio
from starledger.model import CALENDAR, ORDERS
from starledger.operators.ordering import exclusive_running_sum
from starledger.operators.repeats import distinct_versions
from starledger.sources.tables import store_table, write_json_document
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star

# Each feature has a small number of bins, regardless of the data.
FEATURES = {
    "channel": "channel_name",
    "region": "region_name",
    "family": "product_family",
    "size": "least(floor(log2(greatest(ordered_qty, 1))), 8)",
    "promise": "width_bucket(datediff(promised_date, order_date), 0, 30, 15)",
    "part_of_month": "(day(order_date) - 1) div 5",
}

# Smoothing pseudo-count: each bin gets this many orders at the overall late rate, keeping rare bins' weights near 0.
PRIOR_ORDERS = 50


def late_order_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scored_quarters: int = 2,
) -> DataFrame:
    """Train on all but the calendar's last `scored_quarters` quarters, and score the held-out orders.

    Orders are deduplicated, and those with conflicting rows are excluded. Writes the scorecard, which
    `score_orders` can apply to new orders, the scores, and their evaluation metrics.
    """
    star = Star.open(spark, source)
    output_dir = output_folder(spark, "late-orders", output)
    valid_orders = distinct_versions(star[ORDERS], ORDERS.key).where(
        "NOT is_contested AND on_time_flag IN (0, 1)"
    )
    input_cols = [
        "order_id",
        "order_date",
        "promised_date",
        "ordered_qty",
        *ORDERS.dimensions.values(),
    ]
    outcomes = valid_orders.select(
        *input_cols, (1 - col("on_time_flag")).alias("is_late")
    )
    orders = checkpointed(star.label(outcomes, "quarter_seq"))
    is_holdout = (
        col("quarter_seq")
        > star[CALENDAR].agg(F.max("quarter_seq")).scalar() - scored_quarters
    )

    scorecard = store_table(
        fit_scorecard(star, orders.where(~is_holdout)), output_dir, "scorecard"
    )
    scored = score_orders(scorecard, star, orders.where(is_holdout))
    scores = store_table(
        scored.select("order_id", "quarter_seq", "is_late", "late_probability"),
        output_dir,
        "scores",
    )
    write_json_document(evaluate_scores(scores), f"{output_dir}/quality.json")
    return scores


def fit_scorecard(star: Star, orders: DataFrame) -> DataFrame:
    """Compute each bin's counts and `weight`, and the overall `base` log-odds, from orders with a known `is_late`."""
    bin_cols = [bin_expr.alias(name) for name, bin_expr in _feature_bins().items()]
    counts = (
        _join_dimension_labels(star, orders)
        .unpivot(["is_late"], bin_cols, "feature", "band")
        .groupBy("feature", "band")
        .agg(count("*").alias("orders"), F.sum("is_late").alias("late_orders"))
    )
    feature_window = Window.partitionBy("feature")
    # A pseudo-count of 0.5 per class keeps the log-odds finite when only one class is present.
    base_rate = (F.sum("late_orders").over(feature_window) + 0.5) / (
        F.sum("orders").over(feature_window) + 1
    )
    bin_rate = (col("late_orders") + PRIOR_ORDERS * base_rate) / (
        col("orders") + PRIOR_ORDERS
    )
    return counts.withColumns(
        {
            "base": _log_odds(base_rate),
            "weight": _log_odds(bin_rate) - _log_odds(base_rate),
        }
    )


def score_orders(scorecard: DataFrame, star: Star, orders: DataFrame) -> DataFrame:
    """Add `late_probability` to each order. Features may be null or unknown; unseen bins have zero weight."""
    base, weights = 0.0, defaultdict(dict)
    for row in scorecard.collect():
        base, weights[row.feature][row.band] = row.base, row.weight
    log_odds = sum(
        (
            or_zero(map_code(bin_expr, weights[name]))
            for name, bin_expr in _feature_bins().items()
        ),
        lit(base),
    )
    return _join_dimension_labels(star, orders).select(
        *orders.columns, (1 / (1 + exp(-log_odds))).alias("late_probability")
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics.

    `auc` is the probability that a late order scores higher than an on-time one. Scores equal to three decimal places
    are ties and count as half.
    """
    late, on_time = col("late"), col("punctual")
    # Rounding limits the unpartitioned window to at most 1,001 rows.
    score_buckets = scores.groupBy(F.round("late_probability", 3).alias("level")).agg(
        F.sum("is_late").alias("late"),
        F.sum(1 - col("is_late")).cast("double").alias("punctual"),
        F.sum("late_probability").alias("scores"),
    )
    on_time_ranked_below = (
        exclusive_running_sum(on_time, Window.orderBy("level")) + on_time / 2
    )
    return score_buckets.withColumn("outscored", on_time_ranked_below).agg(
        F.sum(late + on_time).cast("bigint").alias("orders"),
        ratio(F.sum(late), F.sum(late + on_time)).alias("late_share"),
        ratio(F.sum("scores"), F.sum(late + on_time)).alias("mean_score"),
        ratio(F.sum(late * col("outscored")), F.sum(late) * F.sum(on_time)).alias(
            "auc"
        ),
    )


def _join_dimension_labels(star: Star, orders: DataFrame) -> DataFrame:
    return star.label(
        orders, "channel_name", "region_name", "product_family", how="left"
    )


def _feature_bins() -> dict[str, Column]:
    return {
        name: fill_unmapped(expr(bin_sql).cast("string"))
        for name, bin_sql in FEATURES.items()
    }


def _log_odds(probability: Column) -> Column:
    return ln(probability / (1 - probability))
