"""Reports over the load audit log (``etl_run_log``).

The log holds one row per load run, so its global orderings and lags run
over a table that grows by a handful of rows a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import rounded_ratio
from carelake.warehouse import Warehouse, as_warehouse


def rejection_rate(extracted: "Column | str" = "rows_extracted", rejected: "Column | str" = "rows_rejected") -> Column:
    """Rejected over extracted times 100, exact, half up to 2 places, as ``decimal(5,2)``.

    0 when nothing (or an unknown number) was extracted; null when the
    rejected count is unknown.
    """
    ext = F.col(extracted) if isinstance(extracted, str) else extracted
    rej = F.col(rejected) if isinstance(rejected, str) else rejected
    rate = F.when(ext > 0, rounded_ratio(rej, ext, 2, factor=100)).otherwise(F.lit(0))
    return rate.try_cast("decimal(5,2)")


def run_log_rejection_rates(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Each audit row's rejection rate, derived from its counts."""
    log = as_warehouse(spark, warehouse).etl_run_log
    return log.select("log_id", rejection_rate().alias("rejection_rate"))


def load_run_history(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Every load run, newest first, with counts, rejection rate, duration, status and error."""
    log = as_warehouse(spark, warehouse).etl_run_log
    return log.select(
        "log_id",
        "run_timestamp",
        "rows_extracted",
        "rows_loaded",
        "rows_rejected",
        rejection_rate().alias("rejection_rate_pct"),
        "duration_seconds",
        "status",
        F.coalesce(F.col("error_message"), F.lit("None")).alias("error_message"),
    ).orderBy(F.col("run_timestamp").desc(), F.col("log_id"))


def data_quality_trend(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Rejection rate and quality score of successful runs, with the change from the previous one."""
    log = as_warehouse(spark, warehouse).etl_run_log
    ok = log.filter(F.col("status") == "SUCCESS").withColumn("rate", rejection_rate())
    prev = F.lag("rate").over(Window.orderBy("run_timestamp", "log_id"))
    return (
        ok.select(
            "run_timestamp",
            "rows_extracted",
            "rows_loaded",
            "rows_rejected",
            F.col("rate").alias("rejection_rate_pct"),
            (F.lit(100) - F.col("rate")).cast("decimal(6,2)").alias("quality_score_pct"),
            prev.alias("prev_rejection_rate"),
            (F.col("rate") - prev).cast("decimal(6,2)").alias("rejection_rate_change"),
            "log_id",
        )
        .orderBy("run_timestamp", "log_id")
        .drop("log_id")
    )


def load_run_series(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """All runs oldest first, numbered from zero and marked successful or not."""
    log = as_warehouse(spark, warehouse).etl_run_log
    index = F.row_number().over(Window.orderBy("run_timestamp", "log_id")) - 1
    return log.select(
        index.cast("long").alias("run_index"),
        (F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("is_success"),
        "log_id",
        "run_timestamp",
        "rows_extracted",
        "rows_loaded",
        "rows_rejected",
        rejection_rate().alias("rejection_rate"),
        "duration_seconds",
        "status",
    ).orderBy("run_index")


def load_kpis(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Run and success counts, and the latest successful run's counts and quality score."""
    log = as_warehouse(spark, warehouse).etl_run_log
    ok = F.col("status") == "SUCCESS"
    # Only successful runs get an ordering value, and max_by skips null orderings.
    latest = F.max_by(
        F.struct("rows_extracted", "rows_loaded", "rows_rejected", rejection_rate().alias("rate")),
        F.when(ok, F.struct("run_timestamp", "log_id")),
    )
    agg = log.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(ok).alias("successful_runs"),
        latest.alias("b"),
    )
    return agg.select(
        "total_runs",
        "successful_runs",
        F.col("b.rows_extracted").alias("rows_extracted"),
        F.col("b.rows_loaded").alias("rows_loaded"),
        F.col("b.rows_rejected").alias("rows_rejected"),
        (F.lit(100) - F.col("b.rate")).cast("decimal(6,2)").alias("quality_score_pct"),
    )
