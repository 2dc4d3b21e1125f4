"""Readmission probabilities: a logistic regression over what is known when a patient leaves."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import to_date_param
from carelake.schemas import DEPARTMENT_SEED, SEVERITIES
from carelake.warehouse import Warehouse, as_warehouse

DAYS = 30
DEPARTMENT_IDS = [row[0] for row in DEPARTMENT_SEED]
NUMBERS = ["earlier_stays", "recent_return", "age", "severity", "abnormal_share", "no_labs"]


def with_next_admission(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Closed ``stays`` with ``next``: the patient's first admission after this one that isn't before the discharge.

    Only the days on which a patient was admitted, and the days from which a
    next admission is sought, are ordered per patient, never single stays.
    """
    since = F.greatest("discharge_date", F.date_add("admission_date", 1))
    wanted = stays.select("patient_id", since.alias("day")).distinct()
    days = admissions.select("patient_id", F.col("admission_date").alias("day"), F.col("admission_date").alias("next")).distinct()
    following = Window.partitionBy("patient_id").orderBy(F.unix_date("day")).rangeBetween(0, Window.unboundedFollowing)
    found = days.unionByName(wanted, allowMissingColumns=True).select(
        "patient_id", "day", F.min("next").over(following).alias("next")).distinct()
    return stays.withColumn("day", since).join(found, ["patient_id", "day"], "left").drop("day")


def with_outcome(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Closed ``stays`` with ``returned``: whether the patient was admitted again 0 to 30 days after the discharge."""
    joined = with_next_admission(stays, admissions)
    return joined.withColumn("returned", F.coalesce(F.datediff("next", "discharge_date") <= DAYS, F.lit(False))).drop("next")


def stay_features(stays: DataFrame, admissions: DataFrame, wh: Warehouse, known_before: dt.date | None = None) -> DataFrame:
    """``stays`` with model inputs dated no later than their discharge (and stored before ``known_before``)."""
    def known(df: DataFrame) -> DataFrame:
        return df if known_before is None else df.filter(F.col("created_at") < F.lit(known_before))

    per_day = admissions.groupBy("patient_id", "admission_date").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("patient_id").orderBy("admission_date").rowsBetween(Window.unboundedPreceding, -1)
    history = per_day.select(
        "patient_id", "admission_date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_earlier"),
        F.datediff("admission_date", F.max("admission_date").over(before)).alias("_gap"))
    closed = stays.select("admission_id", "discharge_date")
    severity = F.array_position(F.array(*[F.lit(s) for s in SEVERITIES]), F.col("severity"))
    worst = known(wh.diagnoses).groupBy("admission_id", "diagnosis_date").agg(F.max(severity).alias("s")).join(
        closed, "admission_id").filter("diagnosis_date <= discharge_date").groupBy("admission_id").agg(F.max("s").alias("_severity"))
    labs = known(wh.lab_results).groupBy("admission_id", "test_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_abnormal").alias("a")).join(closed, "admission_id").filter(
        "test_date <= discharge_date").groupBy("admission_id").agg((F.sum("a") / F.sum("n")).alias("_abnormal"))
    people = wh.patients.select("patient_id", "date_of_birth")
    joined = (stays.join(history, ["patient_id", "admission_date"], "left").join(people, "patient_id", "left")
              .join(worst, "admission_id", "left").join(labs, "admission_id", "left"))
    return joined.select(
        *stays.columns,
        F.log1p(F.coalesce("_earlier", F.lit(0))).alias("earlier_stays"),
        F.coalesce(F.exp(-F.col("_gap") / 90), F.lit(0.0)).alias("recent_return"),
        F.coalesce(F.datediff("admission_date", "date_of_birth") / 36525, F.lit(0.5)).alias("age"),
        F.coalesce("_severity", F.lit(0)).cast("double").alias("severity"),
        F.coalesce("_abnormal", F.lit(0.0)).alias("abnormal_share"),
        F.col("_abnormal").isNull().cast("double").alias("no_labs"),
        *[F.coalesce((F.col("department_id") == i).cast("double"), F.lit(0.0)).alias(f"department_{i}") for i in DEPARTMENT_IDS],
    )


def predict_readmissions(
    spark: SparkSession,
    warehouse: "Warehouse | str",
    score_from: "str | dt.date" = dt.date(2024, 7, 1),
    as_of: "str | dt.date" = dt.date(2025, 6, 30),
) -> DataFrame:
    """The probability that a patient returns within 30 days, for every discharge from ``score_from`` on.

    The model learns from stays whose 30 days had passed, and from rows that
    were stored, before ``score_from``.  ``readmitted`` is null while the 30
    days before ``as_of`` have not passed.  Without stays of both outcomes to
    learn from, every probability is the share seen so far, or 0.
    """
    wh = as_warehouse(spark, warehouse)
    start, today = to_date_param(score_from), to_date_param(as_of)
    columns = ["admission_id", "patient_id", "department_id", "admission_date", "discharge_date"]
    past = wh.admissions.filter(F.col("created_at") < F.lit(start)).select(columns)
    past = past.filter(F.col("admission_date") < F.lit(start))
    learnable = past.filter(F.col("discharge_date") < F.lit(start - dt.timedelta(days=DAYS)))
    training = stay_features(with_outcome(learnable, past), past, wh, start).withColumn("label", F.col("returned").cast("double"))

    stays = wh.admissions.select(columns)
    later = with_outcome(stays.filter(F.col("discharge_date") >= F.lit(start)), stays)
    scored = stay_features(later, stays, wh)
    share, kinds = training.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds == 2:
        inputs = [*NUMBERS, *[f"department_{i}" for i in DEPARTMENT_IDS]]
        assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(training)
        model = LogisticRegression(regParam=0.001).fit(assembled)
        # A plain expression of the coefficients: a fitted model refers to the session, which tasks may not receive.
        weighted = [F.col(name) * float(weight) for name, weight in zip(inputs, model.coefficients)]
        probability = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
    else:
        probability = F.lit(float(share or 0.0))
    settled = F.col("discharge_date") <= F.lit(today - dt.timedelta(days=DAYS))
    return scored.select("admission_id", "patient_id", "discharge_date", F.when(settled, F.col("returned")).alias("readmitted"),
                         probability.alias("readmission_probability"))


def forecast_admissions(
    spark: SparkSession, warehouse: "Warehouse | str", as_of: "str | dt.date" = dt.date(2025, 5, 31), days: int = 30
) -> DataFrame:
    """Expected stays of every department for each of the ``days`` after ``as_of``, a range, and what really came.

    The forecast is the department's daily mean over the last year times a
    factor for the weekday, which is held near 1 until many stays support it.
    The range runs between the 10th and 90th percentile of the last year's
    days, so it should hold four days of five.
    """
    wh = as_warehouse(spark, warehouse)
    today = to_date_param(as_of)
    first, last = today - dt.timedelta(days=364), today + dt.timedelta(days=days)
    counts = wh.admissions.filter(F.col("admission_date").between(F.lit(first), F.lit(last))).groupBy(
        "department_id", F.col("admission_date").alias("forecast_date")).agg(F.count(F.lit(1)).alias("n"))
    calendar = wh.departments.select("department_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date"))
    daily = calendar.join(counts, ["department_id", "forecast_date"], "left").select(
        "department_id", "forecast_date", F.weekday("forecast_date").alias("weekday"), F.coalesce("n", F.lit(0)).alias("n"))
    past = daily.filter(F.col("forecast_date") <= F.lit(today))
    level = past.groupBy("department_id").agg(
        F.avg("n").alias("mean"), F.percentile("n", F.lit(0.1)).alias("low"), F.percentile("n", F.lit(0.9)).alias("high"))
    support = 200  # stays that weigh as much as the assumption that all weekdays are alike
    usual = past.groupBy("department_id", "weekday").agg(F.sum("n").alias("seen"), F.count(F.lit(1)).alias("days")).join(
        level.select("department_id", "mean"), "department_id").select(
        "department_id", "weekday", ((F.col("seen") + support) / (F.col("mean") * F.col("days") + support)).alias("factor"))
    expected = F.col("mean") * F.col("factor")
    return daily.filter(F.col("forecast_date") > F.lit(today)).join(level, "department_id").join(usual, ["department_id", "weekday"]).select(
        "department_id", "forecast_date", expected.alias("expected_admissions"), F.least("low", expected).alias("lower"),
        F.greatest("high", expected).alias("upper"), F.col("n").alias("actual_admissions"))
