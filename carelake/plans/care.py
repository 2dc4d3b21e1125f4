"""Reports for running wards and following up patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import pct, to_date_param
from carelake.plans.prediction import with_next_admission
from carelake.warehouse import Warehouse, as_warehouse


def daily_bed_occupancy(
    spark: SparkSession,
    warehouse: "Warehouse | str",
    start_date: "str | dt.date" = dt.date(2021, 1, 1),
    end_date: "str | dt.date" = dt.date(2025, 6, 30),
) -> DataFrame:
    """Occupied beds and open stays of every department on every day, against its beds.

    A stay occupies a bed from its admission until the day before its
    discharge.  Only the changes on those two days are summed, so a long stay
    costs two rows; running totals over a department's days do the rest.
    """
    wh = as_warehouse(spark, warehouse)
    first, last = F.lit(to_date_param(start_date)), F.lit(to_date_param(end_date))
    is_open = F.col("discharge_date").isNull()
    stays = wh.admissions.filter(is_open | (F.col("discharge_date") > F.col("admission_date")))

    def change(day: str, beds: Column, open_stays: Column) -> Column:
        return F.struct(F.greatest(F.col(day), first).alias("census_date"), beds.alias("beds"), open_stays.alias("open"))

    arrival = change("admission_date", F.when(is_open, 0).otherwise(1), is_open.cast("int"))
    departure = change("discharge_date", F.when(is_open, 0).otherwise(-1), F.lit(0))
    changes = stays.select("department_id", F.inline(F.array(arrival, departure))).groupBy(
        "department_id", "census_date").agg(F.sum("beds").alias("beds"), F.sum("open").alias("open"))
    days = wh.departments.select("department_id", "department_name", "total_beds",
                                 F.explode(F.sequence(first, last)).alias("census_date"))
    so_far = Window.partitionBy("department_id").orderBy("census_date")
    census = days.join(changes, ["department_id", "census_date"], "left").select(
        "department_id", "department_name", "census_date",
        F.coalesce(F.sum("beds").over(so_far), F.lit(0)).alias("occupied_beds"),
        F.coalesce(F.sum("open").over(so_far), F.lit(0)).alias("open_stays"), "total_beds")
    return census.withColumn("occupancy_pct", pct("occupied_beds", "total_beds"))


def abnormal_labs_at_discharge(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Lab tests whose last result up to the discharge was abnormal, one row per stay and test.

    Results are reduced to the last of each day before they meet their stay,
    so a stay with very many results adds few rows to the join.
    """
    wh = as_warehouse(spark, warehouse)
    result = ["lab_result_id", "is_abnormal", "result_value", "reference_min", "reference_max"]
    daily = wh.lab_results.filter(F.col("result_value").isNotNull()).groupBy("admission_id", "test_name", "test_date").agg(
        F.max_by(F.struct(*result), "lab_result_id").alias("r"))
    stays = wh.admissions.filter(F.col("discharge_date").isNotNull()).select("admission_id", "patient_id", "discharge_date")
    last = (
        daily.join(stays, "admission_id").filter(F.col("test_date") <= F.col("discharge_date"))
        .groupBy("admission_id", "patient_id", "discharge_date", "test_name")
        .agg(F.max(F.struct("test_date", "r")).alias("l"))
    )
    return last.filter("l.r.is_abnormal").select(
        "admission_id", "patient_id", "discharge_date", "test_name", "l.test_date", "l.r.result_value",
        "l.r.reference_min", "l.r.reference_max")


def readmission_free_curve(
    spark: SparkSession, warehouse: "Warehouse | str", as_of: "str | dt.date" = dt.date(2025, 6, 30)
) -> DataFrame:
    """Kaplan-Meier estimate, per department and day after discharge, of the share of patients not yet back.

    A stay is at risk until the patient's next admission or ``as_of``, so
    recent discharges count for as long as they have been followed.  Stays
    that ended with the patient's death are left out.  Stays are counted by
    department and days followed before anything is ordered.
    """
    today = F.lit(to_date_param(as_of))
    known = as_warehouse(spark, warehouse).admissions.filter(F.col("admission_date") <= today)
    alive = F.coalesce(F.col("discharge_disposition") != "Expired", F.lit(True))
    closed = known.filter(alive & F.col("discharge_date").between(F.col("admission_date"), today)).groupBy(
        "patient_id", "department_id", "admission_date", "discharge_date").agg(F.count(F.lit(1)).alias("n"))
    followed = with_next_admission(closed, known).groupBy(
        "department_id", F.datediff(F.coalesce("next", today), "discharge_date").alias("day")).agg(
        F.sum("n").alias("left"), F.sum(F.when(F.col("next").isNotNull(), F.col("n")).otherwise(0)).alias("returned"))
    later = Window.partitionBy("department_id").orderBy(F.desc("day"))
    days = followed.withColumn("at_risk", F.sum("left").over(later)).filter("returned > 0")
    so_far = Window.partitionBy("department_id").orderBy("day")
    staying = F.col("at_risk") - F.col("returned")
    share = F.product(staying / F.col("at_risk")).over(so_far)
    variance = F.sum(F.when(staying > 0, F.col("returned") / (F.col("at_risk") * staying))).over(so_far)
    return days.withColumn("share_free", share).select(
        "department_id", "day", "at_risk", "returned", "share_free",
        F.when(F.col("share_free") > 0, F.col("share_free") * F.sqrt(variance)).alias("standard_error"))
