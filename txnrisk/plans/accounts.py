"""What accounts did before a payment, and where stolen money went.

Payments are first summed up by account and hour, so an account has at most one
row per hour however many payments it takes part in, and looking back is a window
over these few rows. The very busy accounts of agents cost no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import AMOUNT, KEY, LABEL, TYPE, is_number
from txnrisk.plans.staging import stage
from txnrisk.session import run_folder
from txnrisk.sources.tables import payments

HOURS = 168


def account_history(spark: SparkSession, tables_dir: str, hours: int = HOURS) -> DataFrame:
    """The dealings of both accounts in the ``hours`` before each payment."""
    money = F.when(is_number(AMOUNT), F.col(AMOUNT)).otherwise(0.0)
    log = stage(spark, payments(spark, tables_dir).dropDuplicates([KEY])
                .select(KEY, "step", "nameOrig", "nameDest", money.alias("money")), "account_history", "log")
    before = Window.partitionBy("account").orderBy("step").rangeBetween(-hours, -1)
    until = Window.partitionBy("account").orderBy("step").rangeBetween(Window.unboundedPreceding, 0)

    def past(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    # Each account only needs its past in the hours when it pays or is paid.
    sender = _summed(_sent(log), _received(log)).select(
        F.col("account").alias("nameOrig"), "step", (F.col("sent") > 0).alias("pays"), past("sent").alias("sent"),
        past("sent_amount").alias("sent_amount"), past("received").alias("gained"),
        past("received_amount").alias("gained_amount")).where("pays").drop("pays")
    recipient = _summed(_received(log), _sender_changes(log, hours)).select(
        F.col("account").alias("nameDest"), "step", (F.col("received") > 0).alias("paid"),
        past("received").alias("received"), past("received_amount").alias("received_amount"),
        F.sum("sender_change").over(until).alias("senders")).where("paid").drop("paid")
    pairs = log.groupBy("nameOrig", "nameDest", "step").agg(F.count("*").alias("n"))
    same_pair = Window.partitionBy("nameOrig", "nameDest").orderBy("step").rangeBetween(-hours, -1)
    pairs = pairs.where("nameDest IS NOT NULL").select(
        "nameOrig", "nameDest", "step", F.coalesce(F.sum("n").over(same_pair), F.lit(0)).alias("pair_payments"))
    return (log.join(sender, ["nameOrig", "step"]).join(recipient, ["nameDest", "step"], "left")
            .join(pairs, ["nameOrig", "nameDest", "step"], "left")
            .select(KEY, "sent", "sent_amount", "gained", "gained_amount", "received", "received_amount",
                    "senders", "pair_payments"))


def _summed(*parts: DataFrame) -> DataFrame:
    """Dealings of one or more kinds added up per account and hour."""
    kinds = list(dict.fromkeys(c for part in parts for c in part.columns if c not in ("account", "step")))
    filled = [part.select("account", "step", *[
        (F.col(c) if c in part.columns else F.lit(0)).cast("double" if c.endswith("amount") else "long").alias(c)
        for c in kinds]) for part in parts]
    return reduce(DataFrame.union, filled).groupBy("account", "step").agg(*[F.sum(c).alias(c) for c in kinds])


def _sent(log: DataFrame) -> DataFrame:
    return log.select(F.col("nameOrig").alias("account"), "step", F.lit(1).alias("sent"),
                      F.col("money").alias("sent_amount"))


def _received(log: DataFrame) -> DataFrame:
    return log.where("nameDest IS NOT NULL").select(
        F.col("nameDest").alias("account"), "step", F.lit(1).alias("received"), F.col("money").alias("received_amount"))


def _sender_changes(log: DataFrame, hours: int) -> DataFrame:
    """By how much the number of an account's recent senders changes, and when.

    A sender is recent from the hour after a payment until ``hours`` later, or
    until its next payment takes over. So each payment adds one and takes it back,
    and no list of senders is needed.
    """
    following = F.lead("step").over(Window.partitionBy("nameDest", "nameOrig").orderBy("step"))
    spans = (log.where("nameDest IS NOT NULL").select("nameDest", "nameOrig", "step").distinct()
             .withColumn("last", F.least(F.col("step") + hours, F.coalesce(following, F.lit(1 << 30)))))
    changes = spans.select(F.col("nameDest").alias("account"), F.explode(F.array(
        F.struct((F.col("step") + 1).alias("step"), F.lit(1).alias("sender_change")),
        F.struct((F.col("last") + 1).alias("step"), F.lit(-1).alias("sender_change")))).alias("at"))
    return changes.select("account", "at.step", "at.sender_change")


ACCOUNT_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT ON (txn_id) txn_id, step, nameOrig, nameDest,
                    CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS money FROM payments),
own AS (SELECT a.txn_id, count(b.txn_id) AS sent, coalesce(sum(b.money), 0) AS sent_amount
        FROM log a LEFT JOIN log b ON b.nameOrig = a.nameOrig AND b.step BETWEEN a.step - 168 AND a.step - 1
        GROUP BY a.txn_id),
gains AS (SELECT a.txn_id, count(b.txn_id) AS gained, coalesce(sum(b.money), 0) AS gained_amount
          FROM log a LEFT JOIN log b ON b.nameDest = a.nameOrig AND b.step BETWEEN a.step - 168 AND a.step - 1
          GROUP BY a.txn_id),
other AS (SELECT a.txn_id, count(b.txn_id) AS received, coalesce(sum(b.money), 0) AS received_amount,
                 count(DISTINCT b.nameOrig) AS senders, count(*) FILTER (WHERE b.nameOrig = a.nameOrig) AS pair_payments
          FROM log a LEFT JOIN log b ON b.nameDest = a.nameDest AND b.step BETWEEN a.step - 168 AND a.step - 1
          WHERE a.nameDest IS NOT NULL GROUP BY a.txn_id)
SELECT txn_id, sent, sent_amount, gained, gained_amount, received, received_amount, senders, pair_payments
FROM own JOIN gains USING (txn_id) LEFT JOIN other USING (txn_id)
"""


def trace_stolen_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account that stolen money can have reached through later payments."""
    return trace(payments(spark, tables_dir), run_folder(spark, "trace_stolen_money"))


def trace(raw: DataFrame, folder: str) -> DataFrame:
    """Follow money from frauds, one payment further in each round.

    A round extends only the chains that came to an account earlier than any chain
    before, since an earlier arrival leaves all later payments open. It is written
    to ``folder``, and so it is computed once. Rounds end when no chain gets ahead;
    as each payment is later than the last, there are no more than hours in the log.
    """
    spark = raw.sparkSession
    back = F.upper(F.trim(TYPE)) == "CASH_IN"
    moves = raw.dropDuplicates([KEY]).where("nameDest IS NOT NULL").select(
        F.when(back, F.col("nameDest")).otherwise(F.col("nameOrig")).alias("source"),
        F.when(back, F.col("nameOrig")).otherwise(F.col("nameDest")).alias("account"), "step",
        (F.col(LABEL) == 1).alias("fraud"), F.when(is_number(AMOUNT), F.col(AMOUNT)).otherwise(0.0).alias("money"))
    moves.write.parquet(f"{folder}/moves")
    moves = spark.read.parquet(f"{folder}/moves")
    frauds = moves.where("fraud").groupBy("account").agg(F.min("step").alias("step"),
                                                         F.sum("money").alias("stolen"))
    frauds.write.parquet(f"{folder}/rounds/hops=1")
    hops = 1
    while not spark.read.parquet(latest := f"{folder}/rounds/hops={hops}").isEmpty():
        arrived = spark.read.parquet(latest).select(F.col("account").alias("source"), F.col("step").alias("since"))
        best = _rounds(spark, folder).groupBy("account").agg(F.min("step").alias("best"))
        hops += 1
        (moves.join(arrived, "source").where("step > since").groupBy("account").agg(F.min("step").alias("step"))
         .join(best, "account", "left").where("best IS NULL OR step < best")
         .select("account", "step", F.lit(0.0).alias("stolen")).write.parquet(f"{folder}/rounds/hops={hops}"))
    return _rounds(spark, folder).groupBy("account").agg(
        F.min("step").alias("first_step"), F.min("hops").alias("hops"), F.sum("stolen").alias("stolen_amount"))


def _rounds(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("account string, step int, stolen double, hops int").parquet(f"{folder}/rounds")
