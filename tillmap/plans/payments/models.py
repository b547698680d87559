"""Lightweight per-feed models, fitted for all feeds at once using aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmap.sources.ledger import FEED_KEYS, FEED_DAY_KEYS
from tillmap.sources.scratch import materialize

# Half-life of the exponential decay weights used to estimate a feed's weekly level.
_HALF_LIFE_WEEKS = 6
# Prior weight, in purchases, for shrinking a feed's weekday shares towards its provider's.
_PROVIDER_WEIGHT = 100


def fit_fee_schedules(entries: DataFrame) -> DataFrame:
    """Fit each feed's effective fee schedule, `flat_fee + rate * gross`, by least squares."""
    purchases = entries.filter(
        "entry_type = 'Purchase' AND gross_amount > 0 AND fee_amount IS NOT NULL"
    ).selectExpr(
        *FEED_KEYS, "double(gross_amount) AS gross", "double(-fee_amount) AS charge"
    )
    gross_varies = "min(gross) < max(gross)"
    fee_varies = "min(charge) < max(charge)"
    return purchases.groupBy(*FEED_KEYS).agg(
        F.expr("count(*) AS n_purchases"),
        F.expr(f"if({gross_varies}, regr_intercept(charge, gross), NULL) AS flat_fee"),
        F.expr(f"if({gross_varies}, regr_slope(charge, gross), NULL) AS rate"),
        F.expr(
            f"if({gross_varies} AND {fee_varies}, regr_r2(charge, gross), NULL) AS r_squared"
        ),
    )


def backtest_purchase_forecast(entries: DataFrame, days: int = 28) -> DataFrame:
    """Backtest a daily purchase forecast per feed, holding out the ledger's last `days` days.

    The forecast is an exponentially weighted weekly level times the weekday's share of purchases.
    For comparison, `baseline` is the simple daily mean over the `days` days before the holdout.
    """
    daily_counts = materialize(
        entries.filter("entry_type = 'Purchase'").groupBy(*FEED_DAY_KEYS).count()
    )
    max_date = daily_counts.agg(F.max("payout_date")).scalar()
    # `age` is 0 on the last training day and negative during the holdout period.
    daily_counts = daily_counts.withColumn(
        "age", F.datediff(max_date, "payout_date") - days
    )
    train = daily_counts.filter("age >= 0")

    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    weekly_counts = train.groupBy(
        *FEED_KEYS, F.expr(f"pow({decay}d, age div 7) AS weight")
    ).agg(
        F.expr("sum(count) AS purchases"),
        F.expr(f"sum(if(age < {days}, count, 0)) AS lately"),
    )
    # Weeks without purchases are excluded: they usually indicate missed exports, not zero sales.
    levels = weekly_counts.groupBy(*FEED_KEYS).agg(
        F.expr("nvl(try_divide(sum(weight * purchases), sum(weight)), 0d) AS level"),
        F.expr("sum(purchases) AS feed_purchases"),
        F.expr(f"sum(lately) / {days} AS baseline"),
    )
    weekday = F.weekday("payout_date").alias("weekday")
    weekday_counts = train.groupBy(*FEED_KEYS, weekday).agg(
        F.sum("count").alias("on_weekday")
    )
    provider_counts = weekday_counts.groupBy("source", "weekday").agg(
        F.sum("on_weekday").alias("purchases")
    )
    provider_share = F.col("purchases") / F.sum("purchases").over(
        Window.partitionBy("source")
    )

    holdout = daily_counts.filter("age < 0")
    date_spine = (
        holdout.groupBy(*FEED_KEYS)
        .agg(
            F.expr(
                "sequence(max(payout_date) + (min(age) + 1), max(payout_date)) AS dates"
            )
        )
        .select(*FEED_KEYS, F.explode("dates").alias("payout_date"))
    )
    smoothed_share = f"""(nvl(on_weekday, 0) + {_PROVIDER_WEIGHT} * nvl(usual_share, 0))
                / (feed_purchases + {_PROVIDER_WEIGHT})"""
    return (
        date_spine.select("*", weekday)
        .join(levels, FEED_KEYS)
        .join(holdout, FEED_DAY_KEYS, "left")
        .join(weekday_counts, [*FEED_KEYS, "weekday"], "left")
        .join(
            provider_counts.withColumn("usual_share", provider_share),
            ["source", "weekday"],
            "left",
        )
        .withColumn("forecast", F.expr(f"round(level * {smoothed_share}, 6)"))
        .selectExpr(
            *FEED_DAY_KEYS, "nvl(count, 0) AS actual_purchases", "baseline", "forecast"
        )
    )
