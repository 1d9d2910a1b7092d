"""Price sensitivity: least-squares slope of log quantity on log unit price per category group.

Lines are first reduced to distinct (category, price, quantity) combinations with a
count, which collapses the table by orders of magnitude; the fit needs only the
weighted sums of x, y, x*x and x*y per group, a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_demand_regression(lines: DataFrame, groups: DataFrame, min_lines: int = 3) -> DataFrame:
    """Elasticity and intercept of ln(bottles) = a + b ln(price) per category group."""
    usable = lines.where(
        F.col("category").isNotNull() & (F.col("bottles_sold") > 0) & (F.col("state_bottle_retail") > 0)
    )
    combos = usable.groupBy("category", "state_bottle_retail", "bottles_sold").agg(F.count(F.lit(1)).alias("w"))
    labelled = combos.join(groups.select("category", "category_group"), "category", "inner")
    x = F.log(F.col("state_bottle_retail"))
    y = F.log(F.col("bottles_sold").cast("double"))
    w = F.col("w")
    sums = labelled.groupBy("category_group").agg(
        F.sum(w).alias("n"),
        F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"),
        F.sum(w * x * y).alias("sxy"),
        F.count_distinct("state_bottle_retail").alias("prices"),
    )
    n = F.col("n")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    fitted = sums.where((n >= min_lines) & (F.col("prices") >= 2)).withColumn("elasticity", slope)
    return fitted.select(
        "category_group",
        F.col("n").cast("bigint").alias("n_lines"),
        "elasticity",
        ((F.col("sy") - F.col("elasticity") * F.col("sx")) / n).alias("intercept"),
    )
