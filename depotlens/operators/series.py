"""Monthly time series. Each series is identified by ``keys`` and has one row per ``year_month``.

Window partition size is bounded by the number of months, regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lag,
    last,
    lead,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from depotlens.functions.statistics import count_slope, trend_label
from depotlens.operators.frames import column

MIN_TREND_MONTHS = 3


def with_month_index(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``month_idx``, the 0-based index of each month within its series. Calendar gaps are not counted."""
    month_index = row_number().over(_month_window(keys)) - 1
    return series.withColumn(
        "month_idx", when(col("year_month").isNotNull(), month_index)
    )


def fit_trend(
    series: DataFrame,
    count_col: str,
    keys: Sequence[str] = (),
    *,
    fewest_months: int = MIN_TREND_MONTHS
) -> DataFrame:
    """Fit a least-squares line of ``count_col`` against the month index for each series.

    Returns ``n_months``, ``total``, ``slope``, ``intercept`` and ``trend``. The last three are null for a series
    shorter than ``fewest_months``. A single-month series, if allowed, has a slope of zero.
    """
    n_months = col("n_months")
    slope = col("slope")
    fitted = (
        with_month_index(series, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_months"),
            F.sum(count_col).alias("total"),
            count_slope(col("month_idx"), col(count_col)).alias("slope"),
        )
        .withColumn("slope", when(n_months >= fewest_months, zeroifnull(slope)))
    )
    intercept = try_divide("total", n_months) - slope * (n_months - 1) / 2
    return fitted.withColumns({"intercept": intercept, "trend": trend_label(slope)})


def fill_nulls(
    series: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls within each series, then backward-fill any leading nulls."""
    running_window = _month_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = _month_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def fill_column(value: Column) -> Column:
        return coalesce(
            last(value, ignorenulls=True).over(running_window),
            first(value, ignorenulls=True).over(full_window),
        )

    return series.withColumns({name: fill_column(column(name)) for name in columns})


def fill_calendar(
    series: DataFrame, calendar: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Extend every series to all months in ``calendar``, which must include every observed month.

    Missing months are forward-filled, or backward-filled before the first row; ``fill_kind`` is 'observed', 'forward'
    or 'backward'. Each row is exploded into the months it covers, so the much larger result is never shuffled.
    """
    months = col("_months")
    source_month = col("_own_month")
    prev_month, next_month = (
        offset_fn("year_month").over(_month_window(keys)) for offset_fn in (lag, lead)
    )
    intervals = series.withColumns(
        {
            "_own_month": col("year_month"),
            "_previous": prev_month,
            "_following": next_month,
        }
    )
    all_months = (
        calendar.select("year_month")
        .distinct()
        .agg(sort_array(collect_list("year_month")))
    )
    intervals = intervals.withColumn("_months", all_months.scalar())
    start = when(col("_previous").isNull(), 1).otherwise(
        array_position(months, source_month)
    )
    stop = coalesce(array_position(months, col("_following")), size(months) + 1)
    dense = intervals.withColumn(
        "year_month", explode(F.slice(months, start, stop - start))
    )
    month = col("year_month")
    fill_kind = (
        when(month == source_month, "observed")
        .when(month > source_month, "forward")
        .otherwise("backward")
    )
    return dense.select(*series.columns, fill_kind.alias("fill_kind"))


def _month_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(asc_nulls_last("year_month"))
