"""Per-store daily sales forecast learned from POS history.

Model, per store: net sales = a + b * t + w(weekday), with t the day number
since the store's first sales day. The trend (a, b) is ordinary least squares
from five sums, and w is the mean trend residual per weekday. All of it is
window and group aggregation over one hash partitioning by store (the
weekday windows and the final grouping reuse it), so fitting costs a single
shuffle of the daily totals and nothing reaches the driver. Predictions
cover ``horizon`` days after each store's last sales day, for comparison with
the finance forecasts; ``forecast_holdout_accuracy`` measures the model on
each store's own most recent days, held out from the fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.plans.compare import pos_store_daily_sales


def fit_daily_sales(daily: DataFrame) -> DataFrame:
    """One row per store: trend, history span and weekday effects.

    ``daily`` has store_code, date and net sales ``y`` (one row per store and day)."""
    store = Window.partitionBy("store_code")
    x = daily.withColumn("first_date", F.min("date").over(store)).withColumn(
        "t", F.datediff("date", "first_date").cast("double")
    )
    n = F.count(F.lit(1)).over(store).cast("double")
    st, sy = F.sum("t").over(store), F.sum("y").over(store)
    stt, sty = F.sum(F.col("t") * F.col("t")).over(store), F.sum(F.col("t") * F.col("y")).over(store)
    x = x.select("*", n.alias("n"), st.alias("st"), sy.alias("sy"), stt.alias("stt"), sty.alias("sty"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    x = x.withColumn(
        "slope", F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    ).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    x = x.withColumn("weekday", F.dayofweek("date")).withColumn(
        "weekday_effect",
        F.avg(F.col("y") - F.col("intercept") - F.col("slope") * F.col("t")).over(
            Window.partitionBy("store_code", "weekday")
        ),
    )
    return x.groupBy("store_code").agg(
        F.first("first_date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("history_days"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        # At most seven entries per store.
        F.map_from_entries(F.collect_set(F.struct("weekday", "weekday_effect"))).alias("weekday_effects"),
    )


def daily_sales_forecast(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    """Predicted net sales per store for the ``horizon`` days after its history."""
    daily = pos_store_daily_sales(spark, base_dir).select("store_code", "date", F.col("pos_net_sales").alias("y"))
    return forecast_from(fit_daily_sales(daily), horizon)


def predicted(model_date: str) -> "F.Column":
    """The model's net sales for the date column ``model_date`` (model columns in scope)."""
    t = F.datediff(model_date, "first_date").cast("double")
    effect = F.coalesce(F.col("weekday_effects")[F.dayofweek(model_date)], F.lit(0.0))
    return F.col("intercept") + F.col("slope") * t + effect


def forecast_from(model: DataFrame, horizon: int) -> DataFrame:
    days = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    days = days.withColumn("forecast_date", F.date_add("last_date", F.col("ahead")))
    return days.select(
        "store_code",
        "forecast_date",
        F.col("ahead").cast("long").alias("days_ahead"),
        predicted("forecast_date").alias("predicted_net_sales"),
        "history_days",
        F.col("slope").alias("trend_per_day"),
    )


def forecast_holdout_accuracy(spark: SparkSession, base_dir: str, holdout_days: int = 7) -> DataFrame:
    """Forecast error per store on its last ``holdout_days`` calendar days.

    Each store's model is fitted on its sales days up to ``holdout_days``
    before its last sales day and scored on the sales days after that: mean
    absolute error, root mean square error, bias (mean of predicted minus
    actual) and mean absolute percentage error over days with non-zero sales.
    Stores whose history ends inside the held-out span have no row. Cutoff,
    fit and scoring share one partitioning by store."""
    daily = pos_store_daily_sales(spark, base_dir).select("store_code", "date", F.col("pos_net_sales").alias("y"))
    cut = F.date_sub(F.max("date").over(Window.partitionBy("store_code")), holdout_days)
    d = daily.withColumn("__cut", cut)
    model = fit_daily_sales(d.filter(F.col("date") <= F.col("__cut")).drop("__cut"))
    held = d.filter(F.col("date") > F.col("__cut")).drop("__cut")
    err = held.join(model, "store_code").select(
        "store_code", "history_days", "y", (predicted("date") - F.col("y")).alias("__e")
    )
    return err.groupBy("store_code").agg(
        F.first("history_days").alias("fit_days"),
        F.count(F.lit(1)).alias("holdout_days"),
        F.avg(F.abs("__e")).alias("mae"),
        F.sqrt(F.avg(F.col("__e") * F.col("__e"))).alias("rmse"),
        F.avg("__e").alias("bias"),
        F.avg(F.when(F.col("y") != 0, F.abs(F.col("__e") / F.col("y")))).alias("mape"),
    )
