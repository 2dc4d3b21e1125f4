"""Exploratory tables: data overview, null profile and the notebook's risk score.

The notebook's risk score differs from :func:`patient_risk_tiers`: an open
stay counts as zero days and patients are ranked on the unrounded score.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import (
    age_on,
    flag_count,
    length_of_stay,
    pct,
    person_name,
    rounded_ratio,
    to_date_param,
)
from carelake.functions.ranking import assign_tiles
from carelake.plans.analytics import DEFAULT_AS_OF, FREQUENCY_TIERS, rate_by_department
from carelake.warehouse import Warehouse, as_warehouse

OVERVIEW_TABLES = ["patients", "admissions", "lab_results", "doctors", "departments"]


def table_row_counts(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Row counts of the main warehouse tables, repeated rows included."""
    wh = as_warehouse(spark, warehouse)
    parts = [
        wh.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in OVERVIEW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column of ``df`` in one scan, listing only columns that have any."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "null_count")
    return long.filter(F.col("null_count") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("long")
    )


def null_profile(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Null counts per column of patients and admissions over every row."""
    wh = as_warehouse(spark, warehouse)
    return null_counts(wh.patients, "patients").unionByName(null_counts(wh.admissions, "admissions"))


def _overall(adm: DataFrame) -> DataFrame:
    los = length_of_stay()
    return adm.agg(
        F.count(F.lit(1)).alias("n"),
        flag_count().alias("r"),
        F.sum(los).alias("s"),
        F.count(los).alias("c"),
        F.count_distinct("patient_id").alias("p"),
    )


def admission_overview(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays, readmissions, rate and mean length of closed stays in one row."""
    adm = as_warehouse(spark, warehouse).admissions
    los = length_of_stay()
    agg = adm.agg(F.count(F.lit(1)).alias("n"), flag_count().alias("r"), F.sum(los).alias("s"), F.count(los).alias("c"))
    return agg.select(
        F.col("n").alias("total_admissions"),
        F.col("r").alias("total_readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
        rounded_ratio("s", "c", 1).alias("avg_length_of_stay"),
    )


def departments_above_mean(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Department rates against the unweighted mean of all department rates.

    The comparison is exact: a rate is above the mean when rate times the
    number of departments exceeds the sum of the rates.
    """
    wh = as_warehouse(spark, warehouse)
    g = rate_by_department(wh.admissions, wh.departments).withColumn("rate", pct("r", "n"))
    everyone = Window.partitionBy()
    total = F.sum("rate").over(everyone)
    count = F.count(F.lit(1)).over(everyone)
    return g.select(
        "department_name",
        F.col("n").alias("total_admissions"),
        F.col("r").alias("readmissions"),
        F.col("rate").alias("readmission_rate_pct"),
        (total.cast("double") / count).alias("mean_rate"),
        (F.col("rate") * count > total).alias("above_mean"),
    ).orderBy(F.col("readmission_rate_pct").desc(), "department_name")


def notebook_risk_scores(adm: DataFrame) -> DataFrame:
    """Per patient: stays, readmissions, mean closed stay, the notebook score and its tier.

    score = stays + 3 * readmissions + (sum of stay lengths, open stays as 0) / (2 * stays).
    Patients are ranked on the exact score (a decimal with 18 places, so
    equal fractions tie and different ones do not), ties by patient_id.
    """
    los = length_of_stay()
    pp = adm.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"),
        flag_count().alias("r"),
        F.sum(los).alias("los_sum"),
        F.count(los).alias("los_n"),
        F.sum(F.coalesce(los, F.lit(0))).alias("all_sum"),
    )
    numerator = F.col("n") * 2 * (F.col("n") + F.col("r") * 3) + F.col("all_sum")
    denominator = F.col("n") * 2
    scored = pp.select(
        "patient_id",
        F.col("n").alias("total_admissions"),
        F.col("r").alias("total_readmissions"),
        rounded_ratio("los_sum", "los_n", 1).alias("avg_los"),
        rounded_ratio(numerator, denominator, 2).alias("risk_score"),
        (numerator.cast("decimal(38,18)") / denominator.cast("decimal(20,0)")).alias("_exact"),
    )
    return assign_tiles(scored, [F.col("_exact").desc(), F.col("patient_id")], FREQUENCY_TIERS, "risk_tier").drop(
        "_exact"
    )


def patient_risk_scores(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """The notebook's risk score per admitted patient and four equal tiers by it."""
    adm = as_warehouse(spark, warehouse).admissions
    return notebook_risk_scores(adm).select(
        "patient_id", "total_admissions", "total_readmissions", "avg_los", "risk_score", "risk_tier"
    )


def _tier_order() -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in FREQUENCY_TIERS]), F.col("risk_tier"))


def risk_tier_distribution(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Patients per tier of the notebook's risk score and their share of all scored patients.

    The tiers are equal parts of all admitted patients, so their sizes follow
    from the number of patients and nobody is ranked.
    """
    adm = as_warehouse(spark, warehouse).admissions
    total = adm.select("patient_id").distinct().agg(F.count(F.lit(1)).alias("total"))
    tiers = total.select("total", F.posexplode(F.array(*[F.lit(t) for t in FREQUENCY_TIERS])).alias("place", "risk_tier"))
    size = F.floor((F.col("total") + len(FREQUENCY_TIERS) - 1 - F.col("place")) / len(FREQUENCY_TIERS)).cast("long")
    return tiers.withColumn("patient_count", size).filter("patient_count > 0").select(
        "risk_tier", "patient_count", rounded_ratio("patient_count", "total", 1, factor=100).alias("share_pct")
    ).orderBy(_tier_order())


def risk_tier_profile(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Mean stays, readmissions and rounded score of the patients in each notebook risk tier."""
    adm = as_warehouse(spark, warehouse).admissions
    g = notebook_risk_scores(adm).groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("p"),
        F.sum("total_admissions").alias("a"),
        F.sum("total_readmissions").alias("r"),
        F.sum("risk_score").alias("s"),
    )
    return g.select(
        "risk_tier",
        rounded_ratio("a", "p", 2).alias("avg_admissions"),
        rounded_ratio("r", "p", 2).alias("avg_readmissions"),
        rounded_ratio("s", "p", 2, num_scale=2).alias("avg_risk_score"),
    ).orderBy(_tier_order())


def high_risk_count(patients: Column) -> Column:
    """Size of the first of four equal tiers over ``patients`` rows: ceil(patients / 4)."""
    return F.floor((patients + 3) / 4).cast("long")


def key_insights(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """One row: overall rate, worst department and its rate, high-risk patients, mean stay."""
    wh = as_warehouse(spark, warehouse)
    overall = _overall(wh.admissions)
    worst = (
        rate_by_department(wh.admissions, wh.departments)
        .withColumn("rate", pct("r", "n"))
        .orderBy(F.col("rate").desc(), "department_name")
        .limit(1)
        .select(F.col("department_name").alias("worst_department"), F.col("rate").alias("worst_department_rate"))
    )
    return overall.join(worst, how="left").select(
        pct("r", "n").alias("overall_rate_pct"),
        "worst_department",
        "worst_department_rate",
        high_risk_count(F.col("p")).alias("high_risk_patients"),
        rounded_ratio("s", "c", 1).alias("avg_length_of_stay"),
    )


def patients_in_tier(
    spark: SparkSession,
    warehouse: "Warehouse | str",
    tier: str = "High Risk",
    as_of: "str | dt.date" = DEFAULT_AS_OF,
) -> DataFrame:
    """Patient detail for one tier of the notebook's risk score (tiers cut over all admitted patients)."""
    wh = as_warehouse(spark, warehouse)
    chosen = notebook_risk_scores(wh.admissions).filter(F.col("risk_tier") == tier)
    people = wh.patients.select(
        "patient_id",
        person_name().alias("patient_name"),
        age_on("date_of_birth", to_date_param(as_of)).alias("age"),
        "insurance_provider",
    )
    return chosen.join(people, "patient_id").select(
        "patient_id", "patient_name", "age", "insurance_provider", "total_admissions", "total_readmissions",
        "risk_score",
    ).orderBy("patient_id")
