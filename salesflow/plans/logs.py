"""Jobs over log files read as lines: order validation with dead-lettering,
global line numbering and day keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.operators.ordering import global_row_number
from salesflow.operators.parse import calendar_day, day_key as day_key_op
from salesflow.operators.validation import checked_order_lines, validate_order_lines
from salesflow.sources.tables import read_table


def order_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order log line accepted, or dead after three attempts with its reason."""
    return validate_order_lines(read_table(spark, data_dir, "order_log_lines"))


def order_log_accepted_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of the accepted order log amounts."""
    return accepted_order_total(order_log_validation(spark, data_dir))


def accepted_order_total(validated: DataFrame) -> DataFrame:
    """Sum of the accepted amounts (the figure the validation job reports)."""
    return validated.where(F.col("status") == "accepted").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("accepted_total"),
        F.count(F.lit(1)).alias("accepted_lines"))


def service_log_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every service log line numbered over all files, in file then line order."""
    lines = read_table(spark, data_dir, "service_log_lines")
    numbered = global_row_number(lines, ["file_name", "line_no"], name="num")
    return numbered.select("file_name", "line_no", "line", "num")


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day text and date of every order log line with a time field."""
    return day_key_op(read_table(spark, data_dir, "order_log_lines"))


def buyer_groups_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning buyers per day of the order log, with the revenue of
    each group.  A buyer is new on the first day with an accepted order."""
    checked = checked_order_lines(read_table(spark, data_dir, "order_log_lines"))
    orders = checked.where("status = 'accepted'").select(
        calendar_day(F.substring(F.get("fields", 2), 1, 10)).alias("day"), F.get("fields", 4).alias("buyer"), "amount")
    per_day = (orders.where("day is not null and buyer != ''").groupBy("buyer", "day").agg(F.sum("amount").alias("amt"))
               .withColumn("is_new", F.col("day") == F.min("day").over(Window.partitionBy("buyer"))))
    revenue = lambda group: F.coalesce(F.sum(F.when(group, F.col("amt"))), F.lit(0)).cast("decimal(28,2)")
    return per_day.groupBy("day").agg(
        F.count_if("is_new").alias("new_buyers"), F.count_if(~F.col("is_new")).alias("returning_buyers"),
        revenue(F.col("is_new")).alias("new_amt"), revenue(~F.col("is_new")).alias("returning_amt"))
