"""Readmission reports over the warehouse.

Every report is a function ``report(spark, warehouse, **params)`` that returns
a lazy DataFrame.  ``warehouse`` is a :class:`~carelake.warehouse.Warehouse`
or the folder holding its tables.

Plans aggregate the fact tables first (partial aggregation absorbs hot keys
map-side) and only then join the much smaller results to dimensions, so no
join ever sees one row per stay when a row per patient or per group will do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import (
    age_on,
    flag_count,
    integral_div,
    length_of_stay,
    month_start,
    pct,
    person_name,
    rounded_ratio,
    to_date_param,
)
from carelake.functions.ranking import assign_tiles
from carelake.functions.rows import repeat_rows
from carelake.operators.windows import previous_in_group
from carelake.warehouse import Warehouse, as_warehouse

DEFAULT_AS_OF = dt.date(2025, 7, 1)

AGE_BANDS = ["Under 18", "18-34", "35-49", "50-64", "65+"]
RISK_TIERS = ["High Risk", "Medium-High Risk", "Medium-Low Risk", "Low Risk"]
FREQUENCY_TIERS = ["High Risk", "Medium-High", "Medium-Low", "Low Risk"]


# ---------------------------------------------------------------- helpers


def stay_measures(df: DataFrame) -> list[Column]:
    """Per-group stays, flagged stays, and the sum and count of closed-stay lengths."""
    los = length_of_stay()
    return [
        F.count(F.lit(1)).alias("n"),
        flag_count().alias("r"),
        F.sum(los).alias("los_sum"),
        F.count(los).alias("los_n"),
    ]


def per_patient(adm: DataFrame) -> DataFrame:
    """One row per patient_id with stays: counts, closed-stay length sums, first and last admission."""
    return adm.groupBy("patient_id").agg(
        *stay_measures(adm),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age < 18, "Under 18")
        .when(age < 35, "18-34")
        .when(age < 50, "35-49")
        .when(age < 65, "50-64")
        .otherwise("65+")
    )


def _wh(spark: SparkSession, warehouse: "Warehouse | str") -> Warehouse:
    return as_warehouse(spark, warehouse)


def rate_by_department(adm: DataFrame, departments: DataFrame) -> DataFrame:
    """Stays and flagged stays per department name (stays grouped by their own department)."""
    by_id = adm.groupBy("department_id").agg(F.count(F.lit(1)).alias("n"), flag_count().alias("r"))
    named = by_id.join(departments.select("department_id", "department_name"), "department_id")
    return named.groupBy("department_name").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))


# ---------------------------------------------------------------- reports


def overall_readmission_rate(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays, stays flagged as readmissions, and the readmission rate over all admissions."""
    adm = _wh(spark, warehouse).admissions
    agg = adm.agg(F.count(F.lit(1)).alias("n"), flag_count().alias("r"))
    return agg.select(
        F.col("n").alias("total_admissions"),
        F.col("r").alias("total_readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
    )


def readmission_by_department(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Readmission counts and rate per department where stays took place, highest rate first."""
    wh = _wh(spark, warehouse)
    return _department_report(rate_by_department(wh.admissions, wh.departments))


def _department_report(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "department_name",
        F.col("n").alias("total_admissions"),
        F.col("r").alias("total_readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
    ).orderBy(F.col("readmission_rate_pct").desc(), F.col("department_name"))


def _age_band_counts(spark: SparkSession, warehouse: "Warehouse | str", as_of, bands) -> DataFrame:
    wh = _wh(spark, warehouse)
    counts = wh.admissions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"), flag_count().alias("r"))
    people = wh.patients.select("patient_id", age_on("date_of_birth", to_date_param(as_of)).alias("age"))
    joined = counts.join(people, "patient_id")
    return joined.groupBy(bands(F.col("age")).alias("age_group")).agg(
        F.sum("n").alias("n"), F.sum("r").alias("r")
    )


def readmission_by_age_group(
    spark: SparkSession, warehouse: "Warehouse | str", as_of: "str | dt.date" = DEFAULT_AS_OF
) -> DataFrame:
    """Readmission counts and rate by the patient's current age band, highest rate first."""
    g = _age_band_counts(spark, warehouse, as_of, age_band)
    return g.select(
        "age_group",
        F.col("n").alias("total_admissions"),
        F.col("r").alias("readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
    ).orderBy(F.col("readmission_rate_pct").desc(), "age_group")


def age_group_profile(
    spark: SparkSession, warehouse: "Warehouse | str", as_of: "str | dt.date" = DEFAULT_AS_OF
) -> DataFrame:
    """Readmission counts and rate by current age band, youngest band first."""
    g = _age_band_counts(spark, warehouse, as_of, age_band)
    order = F.array_position(F.array(*[F.lit(b) for b in AGE_BANDS]), F.col("age_group"))
    return g.select(
        "age_group",
        F.col("n").alias("total_admissions"),
        F.col("r").alias("readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
    ).orderBy(order)


def senior_readmission_split(
    spark: SparkSession, warehouse: "Warehouse | str", as_of: "str | dt.date" = DEFAULT_AS_OF
) -> DataFrame:
    """Readmission rate of patients aged 65 and over against those under 65."""
    g = _age_band_counts(spark, warehouse, as_of, lambda age: F.when(age >= 65, "65+").otherwise("Under 65"))
    return g.select("age_group", pct("r", "n").alias("readmission_rate_pct"))


def top_diagnoses(
    spark: SparkSession, warehouse: "Warehouse | str", more_than: int = 10, k: int = 10
) -> DataFrame:
    """Diagnosis codes with more than ``more_than`` stays, top ``k`` by readmission rate."""
    adm = _wh(spark, warehouse).admissions
    g = adm.groupBy("primary_diagnosis_code").agg(F.count(F.lit(1)).alias("n"), flag_count().alias("r"))
    return (
        g.filter(F.col("n") > more_than)
        .select(
            "primary_diagnosis_code",
            F.col("n").alias("total_admissions"),
            F.col("r").alias("readmissions"),
            pct("r", "n").alias("readmission_rate_pct"),
        )
        .orderBy(F.col("readmission_rate_pct").desc(), "primary_diagnosis_code")
        .limit(k)
    )


def readmission_pairs(spark: SparkSession, warehouse: "Warehouse | str", days: int = 30) -> DataFrame:
    """Every pair of one patient's stays where the second admission falls 0..``days`` days after the first discharge.

    A band join: first stays are keyed by (patient, discharge day div width)
    and also copied into the next bucket; second stays by (patient,
    admission day div width).  With width ``days + 1`` each qualifying pair
    meets in exactly one bucket, so a patient's stays are never compared all
    against all.  Identical stays are collapsed to counts before the join and
    expanded again afterwards, which keeps hot patients cheap without
    dropping a row.
    """
    wh = _wh(spark, warehouse)
    adm = wh.admissions
    width = days + 1
    first = (
        adm.filter(F.col("discharge_date").isNotNull())
        .groupBy("patient_id", "admission_date", "discharge_date")
        .agg(F.count(F.lit(1)).alias("c1"))
        .withColumn("bucket", F.explode(F.array(
            integral_div(F.unix_date("discharge_date"), F.lit(width)),
            integral_div(F.unix_date("discharge_date"), F.lit(width)) + 1,
        )))
    )
    second = (
        adm.groupBy("patient_id", F.col("admission_date").alias("readmission_date"))
        .agg(F.count(F.lit(1)).alias("c2"))
        .withColumn("bucket", integral_div(F.unix_date("readmission_date"), F.lit(width)))
    )
    gap = F.datediff("readmission_date", "discharge_date")
    pairs = (
        first.join(second, ["patient_id", "bucket"])
        .filter((F.col("readmission_date") > F.col("admission_date")) & gap.between(0, days))
        .select(
            "patient_id",
            F.col("admission_date").alias("first_admission_date"),
            "discharge_date",
            "readmission_date",
            gap.alias("days_between"),
            (F.col("c1") * F.col("c2")).alias("copies"),
        )
    )
    names = wh.patients.select("patient_id", person_name().alias("patient_name"))
    named = pairs.join(names, "patient_id").withColumn("_one", F.lit(1).cast("long"))
    return (
        repeat_rows(named, "_one", "copies", "copy")
        .select(
            "patient_id", "patient_name", "first_admission_date", "discharge_date", "readmission_date",
            F.col("days_between").cast("int").alias("days_between"),
        )
        .orderBy("days_between", "patient_id", "first_admission_date", "readmission_date")
    )


def length_of_stay_by_department(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Average, shortest and longest closed stay per department and admission type."""
    wh = _wh(spark, warehouse)
    los = length_of_stay()
    closed = wh.admissions.filter(F.col("discharge_date").isNotNull())
    by_id = closed.groupBy("department_id", "admission_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(los).alias("s"), F.min(los).alias("lo"), F.max(los).alias("hi")
    )
    named = by_id.join(wh.departments.select("department_id", "department_name"), "department_id")
    g = named.groupBy("department_name", "admission_type").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return g.select(
        "department_name",
        "admission_type",
        F.col("n").alias("total_admissions"),
        rounded_ratio("s", "n", 1).alias("avg_length_of_stay"),
        F.col("lo").cast("int").alias("min_stay"),
        F.col("hi").cast("int").alias("max_stay"),
    ).orderBy("department_name", F.col("avg_length_of_stay").desc(), "admission_type")


def frequent_patients(
    spark: SparkSession,
    warehouse: "Warehouse | str",
    as_of: "str | dt.date" = DEFAULT_AS_OF,
    at_least: int = 3,
    k: int = 20,
) -> DataFrame:
    """The ``k`` patients with the most stays (at least ``at_least``), with age, insurer and span."""
    wh = _wh(spark, warehouse)
    pp = per_patient(wh.admissions).filter(F.col("n") >= at_least)
    people = wh.patients.select(
        "patient_id",
        person_name().alias("patient_name"),
        age_on("date_of_birth", to_date_param(as_of)).alias("age"),
        "insurance_provider",
    )
    return (
        pp.join(people, "patient_id")
        .select(
            "patient_id",
            "patient_name",
            "age",
            "insurance_provider",
            F.col("n").alias("admission_count"),
            F.col("r").alias("total_readmissions"),
            "first_admission",
            "last_admission",
            F.datediff("last_admission", "first_admission").alias("days_as_patient"),
        )
        .orderBy(F.col("admission_count").desc(), "patient_id")
        .limit(k)
    )


def doctor_performance(spark: SparkSession, warehouse: "Warehouse | str", at_least: int = 20) -> DataFrame:
    """Readmission rate and mean stay per doctor with at least ``at_least`` stays, with the home department."""
    wh = _wh(spark, warehouse)
    adm = wh.admissions
    g = adm.groupBy("doctor_id").agg(*stay_measures(adm)).filter(F.col("n") >= at_least)
    docs = wh.doctors.select("doctor_id", person_name().alias("doctor_name"), "specialization", "department_id")
    deps = wh.departments.select("department_id", "department_name")
    return (
        g.join(docs, "doctor_id")
        .join(deps, "department_id")
        .select(
            "doctor_name",
            "specialization",
            "department_name",
            F.col("n").alias("total_admissions"),
            F.col("r").alias("readmissions"),
            pct("r", "n").alias("readmission_rate_pct"),
            rounded_ratio("los_sum", "los_n", 1).alias("avg_los"),
        )
        .orderBy(F.col("readmission_rate_pct").desc(), "doctor_name", "total_admissions")
    )


def doctor_rank_in_department(spark: SparkSession, warehouse: "Warehouse | str", at_least: int = 10) -> DataFrame:
    """Rank doctors by readmission rate within each department where they had at least ``at_least`` stays.

    The window runs over (doctor, department) aggregates, whose number is
    bounded by doctors times departments, never over stays.
    """
    wh = _wh(spark, warehouse)
    g = (
        wh.admissions.groupBy("doctor_id", "department_id")
        .agg(F.count(F.lit(1)).alias("n"), flag_count().alias("r"))
        .filter(F.col("n") >= at_least)
        .withColumn("rate", pct("r", "n"))
    )
    docs = wh.doctors.select("doctor_id", person_name().alias("doctor_name"), "specialization")
    deps = wh.departments.select("department_id", "department_name")
    joined = g.join(docs, "doctor_id").join(deps, "department_id")
    rank = F.rank().over(Window.partitionBy("department_id").orderBy(F.col("rate").desc()))
    return joined.select(
        "doctor_name",
        "specialization",
        "department_name",
        F.col("n").alias("total_admissions"),
        F.col("rate").alias("readmission_rate_pct"),
        rank.alias("rank_in_department"),
        "doctor_id",
    ).orderBy("department_name", "rank_in_department", "doctor_name", "doctor_id").drop("doctor_id")


def _monthly(adm: DataFrame) -> DataFrame:
    return adm.groupBy(month_start("admission_date").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("n"), flag_count().alias("r")
    )


def monthly_running_total(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays, readmissions and rate per admission month with a running total of stays.

    The running sum is a window over the monthly aggregate, one row per
    calendar month, so its single partition stays tiny.
    """
    m = _monthly(_wh(spark, warehouse).admissions)
    running = Window.orderBy("admission_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "admission_month",
        F.col("n").alias("monthly_count"),
        F.col("r").alias("monthly_readmissions"),
        pct("r", "n").alias("monthly_readmission_rate"),
        F.sum("n").over(running).alias("running_total_admissions"),
    ).orderBy("admission_month")


def monthly_trend(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays, readmissions and readmission rate per admission month."""
    return monthly_trend_of(_wh(spark, warehouse).admissions)


def monthly_trend_of(adm: DataFrame) -> DataFrame:
    m = _monthly(adm)
    return m.select(
        "admission_month",
        F.col("n").alias("monthly_admissions"),
        F.col("r").alias("monthly_readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
    ).orderBy("admission_month")


def days_since_last_discharge(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """For every stay, the previous stay's discharge date and the days from it to this admission.

    Stays are ordered per patient and month, so no single task orders all of
    one patient's stays (see :mod:`carelake.operators.windows`).
    """
    wh = _wh(spark, warehouse)
    base = wh.admissions.select(
        "patient_id", "admission_id", "admission_date", "discharge_date", "primary_diagnosis_code")
    stays = previous_in_group(base, "patient_id", ["admission_date", "admission_id"], "discharge_date",
                              "prev_discharge_date")
    names = wh.patients.select("patient_id", person_name().alias("patient_name"))
    return (
        stays.join(names, "patient_id")
        .select(
            "patient_id",
            "patient_name",
            "admission_date",
            "discharge_date",
            "primary_diagnosis_code",
            "prev_discharge_date",
            F.datediff("admission_date", "prev_discharge_date").alias("days_since_last_discharge"),
            "admission_id",
        )
        .orderBy("patient_id", "admission_date", "admission_id")
        .drop("admission_id")
    )


def patient_risk_tiers(
    spark: SparkSession, warehouse: "Warehouse | str", as_of: "str | dt.date" = DEFAULT_AS_OF
) -> DataFrame:
    """Risk score per admitted patient and four equal tiers, null scores ranked first."""
    wh = _wh(spark, warehouse)
    pp = per_patient(wh.admissions)
    avg_los = rounded_ratio("los_sum", "los_n", 1)
    scored = pp.select(
        "patient_id",
        F.col("n").alias("total_admissions"),
        F.col("r").alias("total_readmissions"),
        avg_los.alias("avg_los"),
        "last_admission",
    ).withColumn(
        "risk_score",
        (
            (F.col("total_admissions") + F.col("total_readmissions") * 3).cast("decimal(38,2)")
            + F.col("avg_los") * F.lit(0.5).cast("decimal(2,1)")
        ).cast("decimal(38,2)"),
    )
    tiered = assign_tiles(
        scored, [F.col("risk_score").desc_nulls_first(), F.col("patient_id")], RISK_TIERS, "risk_tier"
    )
    people = wh.patients.select(
        "patient_id", person_name().alias("patient_name"), age_on("date_of_birth", to_date_param(as_of)).alias("age")
    )
    return tiered.join(people, "patient_id").select(
        "patient_id", "patient_name", "age", "total_admissions", "total_readmissions", "avg_los",
        "risk_score", "risk_tier", "last_admission",
    )


def monthly_cohorts(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Patients grouped by the month of their first stay: size, readmissions, mean stay, readmissions per patient."""
    pp = per_patient(_wh(spark, warehouse).admissions)
    g = pp.groupBy(month_start("first_admission").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("r").alias("r"),
        F.sum("los_sum").alias("s"),
        F.sum("los_n").alias("c"),
    )
    return g.select(
        "cohort_month",
        F.col("size").alias("cohort_size"),
        F.col("r").alias("total_readmissions"),
        rounded_ratio("s", "c", 1).alias("avg_los"),
        pct("r", "size").alias("readmission_rate_pct"),
    ).orderBy("cohort_month")


def _insurer_groups(wh: Warehouse) -> DataFrame:
    pp = wh.admissions.groupBy("patient_id").agg(*stay_measures(wh.admissions))
    insured = wh.patients.filter(F.col("insurance_provider").isNotNull()).select("patient_id", "insurance_provider")
    return pp.join(insured, "patient_id")


def _insurer_report(g: DataFrame, patients: Column) -> DataFrame:
    return g.select(
        "insurance_provider",
        patients.alias("total_patients"),
        F.col("n").alias("total_admissions"),
        F.col("r").alias("readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
        rounded_ratio("s", "c", 1).alias("avg_length_of_stay"),
    ).orderBy(F.col("readmission_rate_pct").desc(), "insurance_provider")


def readmission_by_insurer(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Readmission rate, patients, stays and mean stay per insurance provider (exact patient counts).

    Stays are first reduced to one row per patient, so after the join each
    row is one distinct patient and counting rows counts patients exactly.
    """
    joined = _insurer_groups(_wh(spark, warehouse))
    g = joined.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("p"),
        F.sum("n").alias("n"), F.sum("r").alias("r"), F.sum("los_sum").alias("s"), F.sum("los_n").alias("c"),
    )
    return _insurer_report(g, F.col("p"))


def approx_readmission_by_insurer(
    spark: SparkSession, warehouse: "Warehouse | str", lg_nominal_entries: int = 16
) -> DataFrame:
    """Insurer report whose patient counts come from theta sketches.

    Stays are joined to their patient's insurer and summed per insurer
    without a per-patient shuffle.  A sketch counts exactly until it holds
    ``2**lg_nominal_entries`` patients; beyond that its relative standard
    error is about 0.4% at the default, so a 2% error is a five-sigma event.
    """
    wh = _wh(spark, warehouse)
    insured = wh.patients.filter(F.col("insurance_provider").isNotNull()).select("patient_id", "insurance_provider")
    los = length_of_stay()
    stays = wh.admissions.select("patient_id", "readmission_flag", los.alias("los")).join(insured, "patient_id")
    g = stays.groupBy("insurance_provider").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", lg_nominal_entries)).alias("p"),
        F.count(F.lit(1)).alias("n"),
        flag_count().alias("r"),
        F.sum("los").alias("s"),
        F.count("los").alias("c"),
    )
    return _insurer_report(g, F.col("p").cast("long"))


LAB_TIERS = [
    "No Abnormal Labs",
    "Low Abnormal (<25%)",
    "Medium Abnormal (25-50%)",
    "High Abnormal (>50%)",
]


def readmission_by_lab_tier(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays banded by their share of abnormal lab results, with readmission rates per band."""
    wh = _wh(spark, warehouse)
    per_stay = wh.lab_results.groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("labs"), F.count_if("is_abnormal").alias("abnormal")
    )
    share = pct("abnormal", "labs")
    banded = per_stay.select(
        "admission_id",
        F.when(share == 0, LAB_TIERS[0])
        .when(share < 25, LAB_TIERS[1])
        .when(share < 50, LAB_TIERS[2])
        .otherwise(LAB_TIERS[3])
        .alias("abnormal_lab_tier"),
    )
    stays = wh.admissions.select("admission_id", "readmission_flag")
    g = banded.join(stays, "admission_id").groupBy("abnormal_lab_tier").agg(
        F.count(F.lit(1)).alias("n"), flag_count().alias("r")
    )
    return g.select(
        "abnormal_lab_tier",
        F.col("n").alias("admissions"),
        F.col("r").alias("readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
    ).orderBy(F.col("readmission_rate_pct").desc(), "abnormal_lab_tier")


def _lab_test_stats(lab: DataFrame) -> DataFrame:
    return lab.filter(F.col("result_value").isNotNull()).groupBy("test_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_abnormal").alias("a"), F.sum("result_value").alias("s")
    )


def abnormal_lab_tests(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Per lab test: results, abnormal results, abnormal share and mean value."""
    g = _lab_test_stats(_wh(spark, warehouse).lab_results)
    return g.select(
        "test_name",
        F.col("n").alias("total_tests"),
        F.col("a").alias("abnormal_count"),
        pct("a", "n").alias("abnormal_rate_pct"),
        rounded_ratio("s", "n", 3, num_scale=3).alias("avg_result_value"),
    ).orderBy(F.col("abnormal_rate_pct").desc(), "test_name")


def lab_tests_over_threshold(spark: SparkSession, warehouse: "Warehouse | str", pct_threshold: float = 50) -> DataFrame:
    """Per lab test, the abnormal share and mean value, flagging shares above ``pct_threshold``."""
    g = _lab_test_stats(_wh(spark, warehouse).lab_results)
    rate = pct("a", "n")
    return g.select(
        "test_name",
        F.col("n").alias("total_tests"),
        F.col("a").alias("abnormal_count"),
        rate.alias("abnormal_rate_pct"),
        rounded_ratio("s", "n", 3, num_scale=3).alias("avg_result"),
        (rate > F.lit(pct_threshold)).alias("over_threshold"),
    ).orderBy(F.col("abnormal_rate_pct").desc(), "test_name")


def executive_summary(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """One row of totals and the diagnosis with the most readmissions; no row when nothing is flagged."""
    adm = _wh(spark, warehouse).admissions
    los = length_of_stay()
    totals = adm.agg(
        F.count_distinct("patient_id").alias("p"),
        F.count(F.lit(1)).alias("n"),
        flag_count().alias("r"),
        F.sum(los).alias("s"),
        F.count(los).alias("c"),
    )
    top = (
        adm.filter(F.col("readmission_flag"))
        .groupBy("primary_diagnosis_code")
        .agg(F.count(F.lit(1)).alias("flagged"))
        .orderBy(F.col("flagged").desc(), F.col("primary_diagnosis_code").asc_nulls_first())
        .limit(1)
        .select(F.col("primary_diagnosis_code").alias("top_readmission_diagnosis"))
    )
    return totals.crossJoin(top).select(
        F.col("p").alias("total_patients"),
        F.col("n").alias("total_admissions"),
        F.col("r").alias("total_readmissions"),
        pct("r", "n").alias("overall_readmission_rate_pct"),
        rounded_ratio("s", "c", 1).alias("avg_length_of_stay"),
        "top_readmission_diagnosis",
    )


def admission_frequency_tiers(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Admitted patients cut into four equal tiers by number of stays; patients per tier."""
    adm = _wh(spark, warehouse).admissions
    counts = adm.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    tiered = assign_tiles(counts, [F.col("n").desc(), F.col("patient_id")], FREQUENCY_TIERS, "risk_tier")
    order = F.array_position(F.array(*[F.lit(t) for t in FREQUENCY_TIERS]), F.col("risk_tier"))
    return tiered.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("patient_count")).orderBy(order)


def derive_length_of_stay(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Each stay's length in days (discharge minus admission), null while open."""
    adm = _wh(spark, warehouse).admissions
    return adm.select("admission_id", length_of_stay().alias("length_of_stay"))


def readmission_pairs_by_department(spark: SparkSession, warehouse: "Warehouse | str", days: int = 30) -> DataFrame:
    """Readmission pairs grouped by the department of the first stay.

    Per department: pairs (every qualifying pair of stays, by the same rule
    as the pairs report but without requiring a patients row), distinct patients with at least one pair, the exact mean gap in days
    (half up, 1 place) and the share of pairs whose second stay began within
    7 days (half up, 2 places).  Departments without pairs are absent.
    """
    wh = _wh(spark, warehouse)
    adm = wh.admissions
    width = days + 1
    first = (
        adm.filter(F.col("discharge_date").isNotNull())
        .groupBy("patient_id", "department_id", "admission_date", "discharge_date")
        .agg(F.count(F.lit(1)).alias("c1"))
        .withColumn("bucket", F.explode(F.array(
            integral_div(F.unix_date("discharge_date"), F.lit(width)),
            integral_div(F.unix_date("discharge_date"), F.lit(width)) + 1,
        )))
    )
    second = (
        adm.groupBy("patient_id", F.col("admission_date").alias("readmission_date"))
        .agg(F.count(F.lit(1)).alias("c2"))
        .withColumn("bucket", integral_div(F.unix_date("readmission_date"), F.lit(width)))
    )
    gap = F.datediff("readmission_date", "discharge_date")
    pairs = (
        first.join(second, ["patient_id", "bucket"])
        .filter((F.col("readmission_date") > F.col("admission_date")) & gap.between(0, days))
        .select("patient_id", "department_id", gap.alias("gap"), (F.col("c1") * F.col("c2")).alias("copies"))
    )
    g = pairs.groupBy("department_id").agg(
        F.sum("copies").alias("pairs"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum(F.col("gap") * F.col("copies")).alias("gap_sum"),
        F.sum(F.when(F.col("gap") <= 7, F.col("copies")).otherwise(0)).alias("within_week"),
    )
    named = g.join(wh.departments.select("department_id", "department_name"), "department_id")
    by_name = named.groupBy("department_name").agg(
        F.sum("pairs").alias("pairs"), F.sum("patients").alias("patients"),
        F.sum("gap_sum").alias("gap_sum"), F.sum("within_week").alias("within_week"),
    )
    return by_name.select(
        "department_name",
        F.col("pairs").cast("long").alias("readmission_pairs"),
        F.col("patients").cast("long").alias("patients_readmitted"),
        rounded_ratio("gap_sum", "pairs", 1).alias("avg_days_between"),
        pct("within_week", "pairs").alias("within_7_days_pct"),
    ).orderBy(F.col("readmission_pairs").desc(), "department_name")


STAY_LENGTH_BANDS = ["Open", "0-2 days", "3-7 days", "8-14 days", "15-30 days", "31+ days"]


def lab_abnormality_by_stay_length(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays banded by length of stay, with their abnormal-lab share and readmission rate.

    Bands: 'Open' (no discharge), '0-2 days' (negative lengths from bad data
    included), '3-7 days', '8-14 days', '15-30 days', '31+ days'.  Per band:
    stays, stays with labs, lab results, abnormal results, the abnormal share
    of results and the readmission rate of the band's stays (both exact, half
    up, 2 places).  Lab rows are reduced to one row per stay before joining.
    """
    wh = _wh(spark, warehouse)
    los = length_of_stay()
    band = (
        F.when(los.isNull(), STAY_LENGTH_BANDS[0])
        .when(los <= 2, STAY_LENGTH_BANDS[1])
        .when(los <= 7, STAY_LENGTH_BANDS[2])
        .when(los <= 14, STAY_LENGTH_BANDS[3])
        .when(los <= 30, STAY_LENGTH_BANDS[4])
        .otherwise(STAY_LENGTH_BANDS[5])
    )
    labs = wh.lab_results.groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("labs"), F.count_if("is_abnormal").alias("abnormal"))
    stays = wh.admissions.select("admission_id", "readmission_flag", band.alias("stay_length_band"))
    g = stays.join(labs, "admission_id", "left").groupBy("stay_length_band").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count("labs").alias("stays_with_labs"),
        F.coalesce(F.sum("labs"), F.lit(0)).alias("lab_results"),
        F.coalesce(F.sum("abnormal"), F.lit(0)).alias("abnormal_results"),
        flag_count().alias("r"),
    )
    order = F.array_position(F.array(*[F.lit(b) for b in STAY_LENGTH_BANDS]), F.col("stay_length_band"))
    return g.select(
        "stay_length_band", "stays", "stays_with_labs", "lab_results", "abnormal_results",
        pct("abnormal_results", "lab_results").alias("abnormal_share_pct"),
        pct("r", "stays").alias("readmission_rate_pct"),
    ).orderBy(order)


MEDICATION_BANDS = ["None", "1", "2", "3", "4 or more"]


def readmission_by_medication_count(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays grouped by how many distinct medications they received, with readmission rate and stay length.

    Medication rows are reduced to one count of distinct non-null names per
    stay before joining the stays; stays without such a row are 'None'.
    Bands: 'None', '1', '2', '3', '4 or more'.  Per band: stays, readmitted
    stays, the readmission rate (exact, half up, 2 places) and the mean
    length of its closed stays (1 place).
    """
    wh = _wh(spark, warehouse)
    meds = wh.medications.groupBy("admission_id").agg(F.count_distinct("medication_name").alias("drugs"))
    drugs = F.coalesce(F.col("drugs"), F.lit(0))
    band = (
        F.when(drugs == 0, MEDICATION_BANDS[0])
        .when(drugs >= 4, MEDICATION_BANDS[4])
        .otherwise(drugs.cast("string"))
    )
    stays = wh.admissions.join(meds, "admission_id", "left").withColumn("medication_band", band)
    g = stays.groupBy("medication_band").agg(*stay_measures(stays))
    order = F.array_position(F.array(*[F.lit(b) for b in MEDICATION_BANDS]), F.col("medication_band"))
    return g.select(
        "medication_band",
        F.col("n").alias("stays"),
        F.col("r").alias("readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
        rounded_ratio("los_sum", "los_n", 1).alias("avg_length_of_stay"),
    ).orderBy(order)


SEVERITIES = ["Critical", "Severe", "Moderate", "Mild"]
UNRECORDED = "Unrecorded"


def readmission_by_diagnosis_severity(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays grouped by the most severe severity among their diagnoses, with readmission rate.

    Severities rank Critical, Severe, Moderate, Mild; a stay whose diagnosis
    rows carry none of them (or that has no diagnosis row) is 'Unrecorded'.
    Diagnosis rows are reduced to one row per stay before joining.  Per
    group, most severe first: stays, their diagnosis rows, readmitted stays,
    the readmission rate (exact, half up, 2 places) and the mean length of
    closed stays (1 place).
    """
    wh = _wh(spark, warehouse)
    rank = F.array_position(F.array(*[F.lit(s) for s in reversed(SEVERITIES)]), F.col("severity"))
    per_stay = wh.diagnoses.groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("diagnoses"), F.max(F.when(rank > 0, rank)).alias("worst"))
    stays = wh.admissions.join(per_stay, "admission_id", "left")
    label = F.coalesce(
        F.try_element_at(F.array(*[F.lit(s) for s in reversed(SEVERITIES)]), F.col("worst").cast("int")),
        F.lit(UNRECORDED),
    )
    stays = stays.withColumn("worst_severity", label)
    g = stays.groupBy("worst_severity").agg(
        *stay_measures(stays), F.coalesce(F.sum("diagnoses"), F.lit(0)).alias("diagnoses"))
    order = F.array_position(F.array(*[F.lit(s) for s in [*SEVERITIES, UNRECORDED]]), F.col("worst_severity"))
    return g.select(
        "worst_severity",
        F.col("n").alias("stays"),
        "diagnoses",
        F.col("r").alias("readmissions"),
        pct("r", "n").alias("readmission_rate_pct"),
        rounded_ratio("los_sum", "los_n", 1).alias("avg_length_of_stay"),
    ).orderBy(order)
