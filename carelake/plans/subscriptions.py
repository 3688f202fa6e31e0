"""When each user was subscribed, rebuilt from the payments, and what that means per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import dates
from carelake.functions.dates import AsOf
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"


def _month(ts: Column) -> Column:
    """Months since year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _first_end(ts: Column) -> Column:
    """The first month whose end (the next month's first moment) isn't before ``ts``."""
    return _month(ts) - F.when(F.date_trunc("month", ts).cast("timestamp_ntz") == ts, 1).otherwise(0)


def covered_spans(payments: DataFrame, most: int) -> DataFrame:
    """What each payment covers: user_id, starts, ends (exclusive), annual, amount_usd.

    ``payments`` holds user_id, id, confirmed_at, annual and amount_usd. Each payment extends the
    subscription from its own time or from the end reached so far, whichever is later. Only the first
    ``most`` payments of a user are followed, so a user with very many is no larger a group than others.
    """
    order = Window.partitionBy("user_id").orderBy("confirmed_at", "id")
    first = payments.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most)
    paid = F.array_sort(F.collect_list(F.struct("nth", "confirmed_at", "annual", "amount_usd")))
    nothing = F.array().cast("array<struct<starts:timestamp_ntz,ends:timestamp_ntz,annual:boolean,amount_usd:decimal(12,2)>>")

    def extend(spans: Column, p: Column) -> Column:
        starts = F.greatest(p["confirmed_at"], F.try_element_at(spans, F.lit(-1))["ends"])
        ends = starts + F.make_ym_interval(F.lit(0), F.when(p["annual"], 12).otherwise(1))
        return F.concat(spans, F.array(F.struct(starts.alias("starts"), ends.alias("ends"), p["annual"].alias("annual"), p["amount_usd"].alias("amount_usd"))))

    return first.groupBy("user_id").agg(paid.alias("paid")).select("user_id", F.inline(F.aggregate("paid", nothing, extend)))


def subscription_movements(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """Per month from the first confirmed payment to the last month that ended by ``as_of``: subscribers at
    its end, those who joined, returned or lapsed since the month before, and the monthly revenue in force.

    Payments without a user or a time of confirmation don't count. Without any payment there are no months."""
    end = dates.as_of_ts(as_of)
    counted = t.payments.where((F.col("status") == "confirmed") & (F.col("confirmed_at") < end) & F.col("user_id").isNotNull()).select(
        "user_id", "id", "confirmed_at", F.coalesce(F.col("billing_cycle") == "annual", F.lit(False)).alias("annual"), "amount_usd")
    first, last = counted.agg(F.min(_month(F.col("confirmed_at"))), F.max(_month(end) - 1)).first()
    months = t.spark.range(first or 0, last + 1 if first is not None else 0).select(F.col("id").cast("int").alias("month"))
    # Each payment adds a month at least, so after one for every month (and two for short months) the rest start after ``as_of``.
    spans = covered_spans(counted, (last or 0) - (first or 0) + 3)
    spans = spans.withColumn("from", F.greatest(_first_end(F.col("starts")), F.lit(first))).withColumn("to", F.least(_first_end(F.col("ends")) - 1, F.lit(last)))
    # Spans of one user don't overlap: each user has one row for a month at most.
    covered = spans.where(F.col("from") <= F.col("to")).select("user_id", "annual", "amount_usd", F.explode(F.sequence("from", "to")).alias("month"))
    own = Window.partitionBy("user_id").orderBy("month")
    covered = covered.withColumn("before", F.lag("month").over(own)).withColumn("next", F.lead("month").over(own))
    per = covered.groupBy("month").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("before").isNull()).alias("joined"),
        F.count_if(F.col("before") < F.col("month") - 1).alias("returned"),
        F.count_if(F.col("next").isNull() | (F.col("next") > F.col("month") + 1)).alias("leaving"),
        F.sum(F.col("amount_usd") * F.when(F.col("annual"), 1).otherwise(12)).alias("yearly"))
    # One row per month: the only window without a partition.
    left = F.lag("leaving").over(Window.orderBy("month"))
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    none = F.lit(0).cast("bigint")
    return months.join(per, "month", "left").select(
        label.alias("month"), *[F.coalesce(c, none).alias(c) for c in ("subscribers", "joined", "returned")],
        F.coalesce(left, none).alias("lapsed"), (F.coalesce(F.col("yearly").cast("double"), F.lit(0.0)) / 12).alias("monthly_usd"))
