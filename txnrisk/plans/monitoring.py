"""A daily table of scoring requests for a dashboard: volume, faults and alerts.

The table only grows: each run adds the days whose figures have changed since the
run before, and readers take the newest figures of every day. So a second run
leaves one copy, late requests correct their own day alone, and no reader ever
meets a half-replaced table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import AMOUNT, MONEY_COLUMNS, TYPE, is_number
from txnrisk.plans.catalog import (RECORD_COLUMNS, REQUEST_KEY, distinct_requests, fitted_catalog,
                                   score_with, top_model)
from txnrisk.session import run_folder
from txnrisk.sources.tables import payment_requests, payments

FIGURES = ("day date, requests long, incomplete long, unseen_type long, total_amount double, alerts long,"
           " alert_amount double, mean_probability double")


def monitor_requests(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Bring the daily figures in the folder ``table`` up to date and return them.

    Requests are scored with the top catalog model. Without ``table`` the figures
    go to a new folder.
    """
    _, unit = top_model(fitted_catalog(spark, tables_dir))
    requests = distinct_requests(payment_requests(spark, tables_dir))
    scored = score_with(unit, requests.select(REQUEST_KEY, "received_at", *RECORD_COLUMNS))
    table = table or f"{run_folder(spark, 'monitor_requests')}/daily"
    update(spark, daily_figures(scored, payments(spark, tables_dir).select(TYPE)), table)
    return latest(spark, table)


def daily_figures(scored: DataFrame, known: DataFrame) -> DataFrame:
    """Figures of scored requests per UTC date; ``known`` holds the types seen in training."""
    # One row per type text, so the join adds no rows; Spark broadcasts it if it is small.
    seen = known.where(F.col(TYPE).isNotNull()).distinct().withColumn("seen", F.lit(True))
    amount = F.when(is_number(AMOUNT), F.col(AMOUNT))
    complete = F.col(TYPE).isNotNull()
    for c in MONEY_COLUMNS:
        complete = complete & is_number(c)
    alert = F.col("fraud_prediction") == 1
    utc = F.to_utc_timestamp("received_at", F.current_timezone())
    return scored.join(seen, TYPE, "left").groupBy(F.to_date(utc).alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(~complete).alias("incomplete"),
        F.count_if(F.col(TYPE).isNotNull() & F.col("seen").isNull()).alias("unseen_type"),
        _total(amount).alias("total_amount"), F.count_if(alert).alias("alerts"),
        _total(F.when(alert, amount)).alias("alert_amount"),
        (_total(F.col("fraud_probability")) / F.count("*")).alias("mean_probability"))


def _total(value):
    """A sum that is the same in any order of the rows, so that unchanged days stay unchanged."""
    return F.coalesce(F.sum(value.cast("decimal(38,12)")).cast("double"), F.lit(0.0))


def update(spark: SparkSession, figures: DataFrame, table: str) -> None:
    """Add the days to the table whose figures differ from the newest ones there."""
    known = latest(spark, table)
    changed = figures.select(known.columns).exceptAll(known)
    written_at = dt.datetime.now(dt.timezone.utc)
    changed.withColumn("written_at", F.lit(written_at)).coalesce(1).write.mode("append").parquet(table)


def latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest figures of every day; none if the table doesn't exist yet."""
    try:
        rows = spark.read.schema(f"{FIGURES}, written_at timestamp").parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FIGURES)
    newest = Window.partitionBy("day").orderBy(F.desc("written_at"))
    return (rows.withColumn("place", F.row_number().over(newest)).where("place = 1")
            .drop("place", "written_at"))
