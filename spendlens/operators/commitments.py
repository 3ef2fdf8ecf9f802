"""How much steady spend is worth committing to in advance."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import from_micros, sum_micros
from spendlens.operators.joins import stored_dimension

GROUP = ["billing_account_id", "currency", "service"]


def commitment_plan(billing: DataFrame, discount: float = 0.25) -> DataFrame:
    """The hourly commitment with the lowest total cost per account, currency and
    service, judged by all past hours.

    A commitment is paid in every hour at ``1 - discount`` of its size, used or not,
    and what an hour costs beyond it is paid in full. Raising it pays off as long as
    more than that share of the hours cost more, so the best one is an order
    statistic of the hourly costs. Only regular cost counts; hours of a group without
    lines cost nothing. A group holds one value per hour, however many lines it has.
    """
    if not 0 <= discount <= 1:
        raise ValueError(f"discount must lie between 0 and 1, not {discount}")
    hourly = stored_dimension(
        billing.where(F.col("cost_type") == "regular")
        .groupBy("billing_account_id", "currency", F.col("service.description").alias("service"), F.expr("unix_seconds(usage_start_time) div 3600").alias("hour"))
        .agg(sum_micros(F.col("cost")).alias("micros"))
    )
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    hours = 0 if first is None else last - first + 1
    paid_hours = (1 - Fraction(str(discount))) * hours
    spending = F.when((F.col("micros") > 0) & F.col("hour").isNotNull(), F.col("micros"))
    costs = hourly.groupBy(*GROUP).agg(F.sort_array(F.collect_list(spending), asc=False).alias("costs"))
    best = costs.withColumn("best", F.coalesce(F.get("costs", F.lit(int(paid_hours))), F.lit(0).cast("long")))
    total = lambda above: F.aggregate("costs", F.lit(0).cast("long"), lambda done, cost: done + F.greatest(cost - above, F.lit(0)))
    return best.select(
        *GROUP, F.lit(hours).cast("long").alias("hours"), from_micros(F.col("best")).alias("commitment"),
        from_micros(total(F.lit(0))).alias("uncommitted_cost"),
        from_micros(F.col("best") * F.lit(float(paid_hours)) + total(F.col("best"))).alias("committed_cost"),
    )
