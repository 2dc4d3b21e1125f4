"""Merging cleaned extract lines into the warehouse.

New rows are found with anti-joins on source ids (labs: on content plus
occurrence number), so loading the same extract twice adds nothing and a
load that stopped half-way can simply be run again.  New keys continue from
the table's current maximum, numbered in delivery order by the distributed
ranking in :mod:`carelake.functions.ranking`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import length_of_stay, strip
from carelake.functions.ranking import dense_keys
from carelake.functions.rows import repeat_rows
from carelake.schemas import DEPARTMENT_SEED, WAREHOUSE_SCHEMAS
from carelake.warehouse import conform, shared_work_dir


def _max_key(df: DataFrame, key: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_start"))


def with_new_keys(rows: DataFrame, existing: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number ``rows`` consecutively after the largest ``key`` in ``existing``, in ``order``.

    The current maximum is a one-row aggregate joined to every row, so the
    numbering stays a distributed job.
    """
    start = _max_key(existing, key)
    keyed = dense_keys(rows, [F.col(c) for c in order], 0, "_n")
    return keyed.crossJoin(F.broadcast(start)).withColumn(key, F.col("_start") + F.col("_n")).drop("_start", "_n")


def assign_surrogate_keys(raw_patients: DataFrame, patients: DataFrame) -> DataFrame:
    """One key per distinct delivered line (``extract_seq``), continuing after the largest patient_id."""
    lines = raw_patients.select("extract_seq").distinct()
    return with_new_keys(lines, patients, "patient_id", ["extract_seq"]).select(
        "extract_seq", F.col("patient_id").alias("surrogate_key")
    )


# ---------------------------------------------------------------- patients


def not_yet_stored(rows: DataFrame, table: DataFrame, source_key: str) -> DataFrame:
    """Rows whose ``source_key`` matches no stored row, comparing null-safely.

    A line without a source id is loaded once; a rerun finds the stored null
    and adds it again no more than any other line.
    """
    known = table.select(F.col(source_key).alias("_known")).distinct()
    return rows.join(known, rows[source_key].eqNullSafe(known["_known"]), "left_anti")


def new_patients(cleaned: DataFrame, patients: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Accepted extract patients whose source id is not yet in ``patients``, as warehouse rows.

    Among new lines sharing a source id only the lowest ``extract_seq`` is
    added.  ``cleaned`` is the output of
    :func:`carelake.operators.cleaning.cleaned_patients`.
    """
    accepted = cleaned.filter("accepted")
    fresh = not_yet_stored(accepted, patients, "source_patient_id")
    first = fresh.groupBy("source_patient_id").agg(F.min("extract_seq").alias("extract_seq"))
    chosen = fresh.join(first, "extract_seq", "left_semi").dropDuplicates(["extract_seq"])
    now = F.lit(run_time).cast("timestamp_ntz")
    keyed = with_new_keys(chosen, patients, "patient_id", ["extract_seq"])
    return conform(keyed.withColumn("created_at", now).withColumn("updated_at", now), "patients")


# ---------------------------------------------------------------- admissions


def patient_lookup(patients: DataFrame) -> DataFrame:
    """Source patient id -> smallest patient_id carrying it."""
    return patients.groupBy("source_patient_id").agg(F.min("patient_id").alias("patient_id"))


def doctor_lookup(doctors: DataFrame) -> DataFrame:
    """Source doctor id -> (doctor_id, home department)."""
    return doctors.groupBy("source_doctor_id").agg(
        F.min(F.struct("doctor_id", F.col("department_id").alias("home_department_id"))).alias("d")
    ).select("source_doctor_id", "d.doctor_id", "d.home_department_id")


def resolve_stays(cleaned: DataFrame, patients: DataFrame, doctors: DataFrame, departments: DataFrame) -> DataFrame:
    """Accepted stay lines with patient, doctor and department ids and an ``orphan_reason``.

    Ids are matched on the stripped source ids, exactly and case-sensitively.
    An unknown or blank department name falls back to the doctor's home
    department.  Lines without a patient get 'Unresolved patient_id', then
    lines without a doctor 'Unresolved doctor_id'.
    """
    accepted = cleaned.filter("accepted").withColumn("_pid", strip("source_patient_id")).withColumn(
        "_did", strip("source_doctor_id")
    )
    by_patient = patient_lookup(patients).withColumnRenamed("source_patient_id", "_pid")
    by_doctor = doctor_lookup(doctors).withColumnRenamed("source_doctor_id", "_did")
    by_name = departments.groupBy(F.col("department_name").alias("department")).agg(
        F.min("department_id").alias("named_department_id")
    )
    joined = (
        accepted.join(by_patient, "_pid", "left")
        .join(by_doctor, "_did", "left")
        .join(by_name, "department", "left")
    )
    reason = F.when(F.col("patient_id").isNull(), "Unresolved patient_id").when(
        F.col("doctor_id").isNull(), "Unresolved doctor_id"
    )
    return joined.withColumn("department_id", F.coalesce("named_department_id", "home_department_id")).withColumn(
        "orphan_reason", reason
    ).drop("_pid", "_did", "named_department_id", "home_department_id")


def new_admissions(resolved: DataFrame, admissions: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Resolved stays whose source id is not yet in ``admissions``, as warehouse rows with new keys."""
    linked = resolved.filter(F.col("orphan_reason").isNull())
    fresh = not_yet_stored(linked, admissions, "source_admission_id")
    keyed = with_new_keys(fresh, admissions, "admission_id", ["extract_seq"])
    return conform(keyed.withColumn("created_at", F.lit(run_time).cast("timestamp_ntz")), "admissions")


def added_admissions_view(rows: DataFrame) -> DataFrame:
    """Added stays as reported to callers, with the derived length of stay."""
    return rows.select(
        "source_admission_id", "patient_id", "doctor_id", "department_id", "admission_date", "discharge_date",
        "admission_type", "discharge_disposition", "primary_diagnosis_code", "readmission_flag",
        "days_to_readmission", length_of_stay().alias("length_of_stay"),
    )


# ---------------------------------------------------------------- lab results

LAB_CONTENT = [
    "admission_id", "test_name", "test_date", "result_value", "result_unit", "reference_min", "reference_max",
]


def resolve_labs(cleaned: DataFrame, admissions: DataFrame) -> DataFrame:
    """Accepted lab lines with their stay's admission_id, or 'Unresolved admission_id' as ``orphan_reason``.

    The lookup holds one row per stay number of the extract.  It is
    checkpointed, so that both sides of the join are plain shuffles and
    adaptive execution can split the lines of a very busy stay.
    """
    accepted = cleaned.filter("accepted").withColumn("_aid", strip("source_admission_id"))
    wanted = accepted.select("_aid").distinct()
    shared_work_dir(cleaned.sparkSession)
    lookup = (
        admissions.select(F.col("source_admission_id").alias("_aid"), "admission_id")
        .join(wanted, "_aid", "left_semi")
        .groupBy("_aid").agg(F.min("admission_id").alias("admission_id"))
        .checkpoint()
    )
    joined = accepted.join(lookup, "_aid", "left").drop("_aid")
    return joined.withColumn(
        "orphan_reason", F.when(F.col("admission_id").isNull(), F.lit("Unresolved admission_id"))
    )


def lab_rows(resolved: DataFrame) -> DataFrame:
    """Linked lab lines in warehouse types (values as decimal(10,3), rounded half up)."""
    return resolved.filter(F.col("orphan_reason").isNull()).select(
        "extract_seq",
        "admission_id",
        F.coalesce(F.col("test_name"), F.lit("Unknown")).alias("test_name"),
        "test_date",
        F.col("result_value").try_cast("decimal(10,3)").alias("result_value"),
        "result_unit",
        F.col("reference_min").try_cast("decimal(10,3)").alias("reference_min"),
        F.col("reference_max").try_cast("decimal(10,3)").alias("reference_max"),
        "is_abnormal",
    )


# Delivery numbers that one task orders at a time for one content.
DELIVERY_RANGE = 1 << 20


def number_new_copies(incoming: DataFrame, held: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Incoming lab rows that are new results, each with its occurrence number ``_k`` within its content.

    Rows are equal when all content columns are equal (nulls equal).  The
    k-th incoming copy of a content, in delivery order, is new when fewer
    than k equal rows were held (``held``: content and ``_held`` count).
    ``prior`` counts equal rows delivered earlier in the same feed (content
    and ``_prior``); they take the first occurrence numbers.

    A content delivered very often is counted per range of delivery numbers.
    Each range starts with one extra row that carries the copies before it
    and the count held, so no task orders a whole content and no join follows.
    """
    lines = incoming.groupBy(*LAB_CONTENT, "extract_seq", "is_abnormal").agg(
        F.count(F.lit(1)).alias("_copies")).withColumn("_range", F.floor(F.col("extract_seq") / DELIVERY_RANGE))
    counts = lines.groupBy(*LAB_CONTENT, "_range").agg(F.sum("_copies").alias("_copies"))
    counts = counts.unionByName(held.select(*LAB_CONTENT, "_held"), allowMissingColumns=True)
    if prior is not None:
        counts = counts.unionByName(prior.select(*LAB_CONTENT, F.col("_prior").alias("_copies")), allowMissingColumns=True)
    # Counts held and prior have no range and sort first.
    earlier = Window.partitionBy(*LAB_CONTENT).orderBy(F.col("_range").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select(
        *LAB_CONTENT, "_range",
        F.coalesce(F.sum("_copies").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.max("_held").over(earlier), F.lit(0)).alias("_held"),
    ).filter("_range is not null")
    so_far = Window.partitionBy(*LAB_CONTENT, "_range").orderBy(
        F.col("_before").asc_nulls_last(), "extract_seq", "is_abnormal").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = lines.unionByName(starts, allowMissingColumns=True).withColumn(
        "_last", F.sum(F.coalesce("_before", "_copies")).over(so_far)).withColumn(
        "_held", F.max("_held").over(so_far)).filter("_copies is not null")
    ranged = numbered.withColumn("_first", F.greatest(F.col("_last") - F.col("_copies"), F.col("_held")) + 1)
    return repeat_rows(ranged, "_first", "_last", "_k").select(*LAB_CONTENT, "extract_seq", "is_abnormal", "_k")


def on_touched_days(rows: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ``rows`` of every stay and day (``admission_id`` and ``test_date``) that ``incoming`` touches.

    The incoming dates bound the scan, so row groups outside them are skipped.
    """
    days = incoming.agg(F.min("test_date").alias("first"), F.max("test_date").alias("last")).first()
    touched = incoming.select("admission_id", "test_date").distinct()
    near = rows.filter(F.col("test_date").between(F.lit(days["first"]), F.lit(days["last"])))
    return near.join(touched, ["admission_id", "test_date"], "left_semi")


def held_copies(incoming: DataFrame, lab_results: DataFrame) -> DataFrame:
    """How many rows ``lab_results`` holds of each content, for stays and days that ``incoming`` touches."""
    return on_touched_days(lab_results, incoming).groupBy(*LAB_CONTENT).agg(F.count(F.lit(1)).alias("_held"))


def new_lab_results(resolved: DataFrame, lab_results: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Linked lab lines not yet stored, as warehouse rows with new keys.

    Rows are equal when all content columns are equal (nulls equal).  The
    k-th incoming copy of a content, in delivery order, is added only when
    the table holds fewer than k equal rows, so re-delivered results are kept
    and a rerun adds nothing.
    """
    incoming = lab_rows(resolved)
    fresh = number_new_copies(incoming, held_copies(incoming, lab_results))
    keyed = with_new_keys(fresh, lab_results, "lab_result_id", ["extract_seq", "_k"])
    return conform(keyed.withColumn("created_at", F.lit(run_time).cast("timestamp_ntz")), "lab_results")


def added_labs_view(rows: DataFrame) -> DataFrame:
    return rows.select(*LAB_CONTENT, "is_abnormal")


# ---------------------------------------------------------------- dimensions


def department_seed(spark: SparkSession, run_time: dt.datetime) -> DataFrame:
    """The nine departments, each with a type equal to its name."""
    rows = [(i, name, name, floor, beds, run_time) for i, name, floor, beds, _ in DEPARTMENT_SEED]
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["departments"])


def doctors_from_roster(roster: DataFrame, departments: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Roster rows linked to the department named by their specialization, with new keys.

    The roster carries ``source_doctor_id``, names, ``specialization`` and
    optionally ``years_experience``, ``email`` and ``phone``.
    """
    spec = specialization_departments(roster.sparkSession)
    linked = roster.join(F.broadcast(spec), "specialization", "left").join(
        departments.select("department_name", "department_id"), "department_name", "left"
    )
    for name, default in (("years_experience", F.lit(0)), ("email", F.lit(None)), ("phone", F.lit(None)),
                          ("is_active", F.lit(True))):
        if name not in linked.columns:
            linked = linked.withColumn(name, default)
    keyed = dense_keys(linked, [F.col("source_doctor_id")], 0, "doctor_id")
    return conform(keyed.withColumn("created_at", F.lit(run_time).cast("timestamp_ntz")), "doctors")


def specialization_departments(spark: SparkSession) -> DataFrame:
    """Specialization -> department name, from the department seed list."""
    return spark.createDataFrame([(spec, name) for _, name, _, _, spec in DEPARTMENT_SEED],
                                 "specialization string, department_name string")
