"""Ordinary least squares of one variable on another, as one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit y = intercept + slope * x over all rows with equal weight.

    One row: ``n, slope, intercept, r2``. Slope and intercept are NULL when x
    takes fewer than two distinct values; r2 is also NULL when y is constant.
    Moments are combined per partition and merged, so the fit is one pass.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    moments = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(xs).alias("_xmin"), F.max(xs).alias("_xmax"),
        F.min(ys).alias("_ymin"), F.max(ys).alias("_ymax"),
        F.covar_pop(xs, ys).alias("_cxy"),
        F.var_pop(xs).alias("_vx"),
        F.var_pop(ys).alias("_vy"),
        F.avg(xs).alias("_mx"), F.avg(ys).alias("_my"),
    )
    fitted = F.col("_xmin") < F.col("_xmax")
    slope = F.when(fitted, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(fitted & (F.col("_ymin") < F.col("_ymax")),
                (F.col("_cxy") * F.col("_cxy")) / (F.col("_vx") * F.col("_vy")))
    return moments.select(
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(fitted, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )
