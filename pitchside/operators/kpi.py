"""Month-over-month satisfaction KPIs and monthly waterfalls.

Monthly figures are aggregated first (partial aggregation on the map side,
so a hot place or month never reaches one task unaggregated). The previous
month's values are then read with ``lag`` over each group's months, and only
when the previous row is the immediately preceding calendar month, so a gap
gives null. The window runs over aggregated months, one small partition per
group, and the aggregate is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import month_start

# Targets the satisfaction KPIs are judged against: mean rating up by at
# least 0.10, review count up by at least 5%, negative share down by at least 5%.
RATING_GROWTH_TARGET = 0.10
REVIEW_GROWTH_TARGET = 0.05
NEGATIVE_SHARE_TARGET = -0.05


def monthly_stats(reviews: DataFrame, rating: str = "rating", date: str = "review_date",
                  by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` and calendar month: review count, mean rating and the share
    rated 1 or 2, over rows with a 1-5 rating and a date."""
    valid = reviews.where(F.col(rating).between(1, 5) & F.col(date).isNotNull())
    return (valid.groupBy(*by, month_start(date).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg(rating).alias("avg_rating"),
                 F.count_if(F.col(rating) <= 2).alias("_negative"))
            .withColumn("negative_share", F.col("_negative") / F.col("reviews"))
            .drop("_negative"))


def with_previous_month(stats: DataFrame, columns: Sequence[str],
                        by: Sequence[str] = (), prefix: str = "prev_") -> DataFrame:
    """Attach the same group's values of the immediately preceding calendar
    month as ``prev_<column>``; null when that month has no row."""
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months("month", -1)
    out = stats
    for c in columns:
        out = out.withColumn(prefix + c, F.when(adjacent, F.lag(c).over(w)))
    return out


def relative_change(current, previous) -> F.Column:
    """``current / previous - 1``; null when previous is null or 0."""
    return F.try_divide(current, F.when(previous != 0, previous)) - 1


def kpi_table(reviews: DataFrame, rating: str = "rating", date: str = "review_date",
              by: Sequence[str] = ()) -> DataFrame:
    """All three KPIs per ``by`` and month, with their previous-month values."""
    stats = monthly_stats(reviews, rating, date, by)
    s = with_previous_month(stats, ["reviews", "avg_rating", "negative_share"], by)
    return (s
            .withColumn("rating_growth", F.col("avg_rating") - F.col("prev_avg_rating"))
            .withColumn("review_growth",
                        relative_change(F.col("reviews").cast("double"),
                                        F.col("prev_reviews").cast("double")))
            .withColumn("negative_share_change",
                        relative_change(F.col("negative_share"), F.col("prev_negative_share")))
            .withColumn("negative_points_change",
                        F.col("negative_share") - F.col("prev_negative_share"))
            .withColumn("rating_target_met", F.col("rating_growth") >= RATING_GROWTH_TARGET)
            .withColumn("review_target_met", F.col("review_growth") >= REVIEW_GROWTH_TARGET)
            .withColumn("negative_target_met",
                        F.col("negative_share_change") <= NEGATIVE_SHARE_TARGET))


def running_total(df: DataFrame, value: str, order: str = "month",
                  by: Sequence[str] = ()) -> F.Column:
    """Sum of ``value`` over all rows up to and including this one.

    Applied to monthly aggregates only, whose size is bounded by the calendar
    span rather than by the data, so an unpartitioned window is small.
    """
    w = (Window.partitionBy(*by) if by else Window).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)
