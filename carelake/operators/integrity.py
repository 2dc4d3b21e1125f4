"""Declared warehouse rules as DataFrame jobs, and rewrites that honour them.

Parquet tables cannot enforce CHECK, UNIQUE or FOREIGN KEY rules, so each
rule becomes a scan that reports breaches.  Deletes and truncations write
new table versions instead of changing files in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carelake.functions.exprs import to_date_param
from carelake.schemas import (
    ADMISSION_TYPES,
    BLOOD_TYPES,
    DEPARTMENT_NAMES,
    DIAGNOSIS_TYPES,
    DISCHARGE_DISPOSITIONS,
    FOREIGN_KEYS,
    GENDERS,
    NOT_NULL,
    PIPELINE_STAGES,
    PRIMARY_KEYS,
    RUN_STATUSES,
    SEVERITIES,
    TEXT_LENGTHS,
    UNIQUE_KEYS,
    WAREHOUSE_SCHEMAS,
)
from carelake.warehouse import Warehouse


def _breach(rule_passes: Column) -> Column:
    """A rule is broken only when it evaluates to false; null passes, as in SQL CHECK."""
    return F.coalesce(~rule_passes, F.lit(False))


def admission_rules() -> list[tuple[str, Column]]:
    """(rule name, passes) for the admissions table's declared rules."""
    c = F.col
    required = NOT_NULL["admissions"]
    return [
        ("not_null", ~reduce(lambda a, b: a | b, [c(x).isNull() for x in required])),
        ("admission_type", c("admission_type").isin(ADMISSION_TYPES)),
        ("discharge_disposition", c("discharge_disposition").isNull() | c("discharge_disposition").isin(DISCHARGE_DISPOSITIONS)),
        ("code_length", F.length("primary_diagnosis_code") <= 10),
        ("discharge_before_admission", ~(c("discharge_date") < c("admission_date"))),
        ("negative_days", c("days_to_readmission") >= 0),
        ("flag_days_mismatch", (c("readmission_flag") & c("days_to_readmission").isNotNull())
         | (~c("readmission_flag") & c("days_to_readmission").isNull())),
    ]


def report_breaches(df: DataFrame, id_col: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row id, broken rule), in a single scan of ``df``."""
    names = F.array_compact(F.array(*[F.when(_breach(passes), F.lit(name)) for name, passes in rules]))
    return df.select(F.col(id_col), F.explode(names).alias("rule"))


def check_admission_rules(admissions: DataFrame) -> DataFrame:
    """Every (admission_id, rule) breach of the admissions table's declared rules."""
    return report_breaches(admissions, "admission_id", admission_rules())


def table_rules(table: str, as_of: dt.date) -> list[tuple[str, Column]]:
    """Not-null, length, range, domain and cross-column rules declared for ``table``."""
    c = F.col
    rules: list[tuple[str, Column]] = []
    for col in [PRIMARY_KEYS[table], *NOT_NULL.get(table, [])]:
        rules.append((f"not_null:{col}", c(col).isNotNull()))
    for col, n in TEXT_LENGTHS.get(table, {}).items():
        rules.append((f"length:{col}", F.char_length(col) <= n))
    if table == "departments":
        rules += [("department_type", c("department_type").isin(DEPARTMENT_NAMES)),
                  ("floor_number", c("floor_number") > 0), ("total_beds", c("total_beds") > 0)]
    elif table == "doctors":
        rules += [("years_experience", c("years_experience") >= 0)]
    elif table == "patients":
        rules += [("gender", c("gender").isin(GENDERS)),
                  ("blood_type", c("blood_type").isNull() | c("blood_type").isin(BLOOD_TYPES)),
                  ("date_of_birth", c("date_of_birth").between(F.lit(dt.date(1900, 1, 1)), F.lit(as_of)))]
    elif table == "admissions":
        rules += [r for r in admission_rules() if r[0] != "not_null"]
    elif table == "diagnoses":
        rules += [("diagnosis_type", c("diagnosis_type").isin(DIAGNOSIS_TYPES)),
                  ("severity", c("severity").isNull() | c("severity").isin(SEVERITIES))]
    elif table == "medications":
        rules += [("end_before_start", ~(c("end_date") < c("start_date")))]
    elif table == "lab_results":
        rules += [("reference_range", ~(c("reference_min") > c("reference_max")))]
    elif table == "etl_run_log":
        rules += [("pipeline_stage", c("pipeline_stage").isin(PIPELINE_STAGES)),
                  ("status", c("status").isin(RUN_STATUSES))]
    return rules


def check_row_constraints(wh: Warehouse, as_of: "str | dt.date | None" = None) -> DataFrame:
    """Every row breaking a declared rule in the eight tables: (table_name, row_id, rule)."""
    today = to_date_param(as_of) if as_of is not None else dt.date.today()
    parts = []
    for table in WAREHOUSE_SCHEMAS:
        key = PRIMARY_KEYS[table]
        found = report_breaches(wh.table(table), key, table_rules(table, today))
        parts.append(found.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_id"), "rule"))
    return reduce(DataFrame.unionByName, parts)


def check_unique_keys(wh: Warehouse) -> DataFrame:
    """Primary-key and unique-key values that occur in more than one row."""
    parts = []
    keys = [(t, (PRIMARY_KEYS[t],)) for t in WAREHOUSE_SCHEMAS] + UNIQUE_KEYS
    for table, cols in keys:
        df = wh.table(table)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        dup = df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")
        parts.append(dup.select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
            (value if len(cols) > 1 else F.col(cols[0]).cast("string")).alias("key_value"), "occurrences",
        ))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Child rows whose non-null foreign key has no parent, over the eight declared relationships.

    Each relationship is one anti-join of the child's row ids and foreign keys
    with the parent's keys.  Where the parents grow with the data, both sides
    are dealt by key and a task holds its share of the parents' keys only;
    child rows, which are many more, pass by without being sorted.
    """
    parts = []
    for child_table, fk, parent_table in FOREIGN_KEYS:
        child = wh.table(child_table)
        parents = wh.table(parent_table).select(F.col(PRIMARY_KEYS[parent_table]).alias("_parent"))
        if parent_table in ("patients", "admissions"):
            parents = parents.hint("shuffle_hash")
        orphans = child.filter(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_parent"), "left_anti")
        parts.append(orphans.select(
            F.lit(child_table).alias("child_table"),
            F.col(PRIMARY_KEYS[child_table]).cast("long").alias("child_id"),
            F.lit(fk).alias("fk_column"),
            F.col(fk).cast("long").alias("missing_value"),
        ))
    return reduce(DataFrame.unionByName, parts)


DEPENDANTS_OF_ADMISSIONS = ["diagnoses", "medications", "lab_results"]

# What deleting a parent row does to each child: (child, column, rule) per parent table.
DELETE_RULES: dict[str, list[tuple[str, str, str]]] = {
    "departments": [("doctors", "department_id", "restrict"), ("admissions", "department_id", "restrict")],
    "patients": [("admissions", "patient_id", "restrict")],
    "doctors": [("admissions", "doctor_id", "restrict"), ("medications", "prescribed_by", "set_null")],
    "admissions": [("diagnoses", "admission_id", "cascade"), ("medications", "admission_id", "cascade"),
                   ("lab_results", "admission_id", "cascade")],
}


class DeleteRefused(ValueError):
    """A delete would leave child rows pointing at a removed parent under a restrict rule."""


def _rewrite_touched(wh: Warehouse, table: str, column: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame],
                     target: str) -> tuple[Warehouse, int]:
    """Apply ``change`` to the files of ``table`` that hold a row whose ``column`` is in ``keys``; others stay as they are.

    Also returns how many rows the change removed.
    """
    touched, others = wh.split_files(table, column, keys)
    if not touched.locations[table]:
        return wh, 0
    written = Observation(f"rewrite_{table}")
    changed = change(touched.table(table)).observe(written, F.count(F.lit(1)).alias("n"))
    new_wh = wh.rewrite(table, changed, target)
    return new_wh.with_locations(table, (*others.locations[table], *new_wh.locations[table])), touched.table(table).count() - written.get["n"]


def delete_rows(wh: Warehouse, table: str, keys: DataFrame, target: str, column: str | None = None) -> tuple[Warehouse, DataFrame]:
    """Delete the rows of ``table`` whose ``column`` (its primary key by default) is in ``keys`` (one column).

    Restrict rules refuse the delete when a child still points at a deleted
    row; cascade rules delete those children (recursively); set-null rules
    clear the child's column.  Only files that hold such a row are rewritten,
    below ``target``.  Returns the new warehouse and rows deleted and
    remaining per changed table.
    """
    column = column or PRIMARY_KEYS[table]
    doomed = keys.select(F.col(keys.columns[0]).alias("_gone")).distinct()
    rules = DELETE_RULES.get(table, [])
    if rules and column != PRIMARY_KEYS[table]:
        pk = PRIMARY_KEYS[table]
        gone = wh.table(table).join(doomed, F.col(column) == F.col("_gone"), "left_semi").select(F.col(pk).alias("_gone"))
    else:
        gone = doomed
    for child, reference, rule in rules:
        if rule == "restrict" and not wh.table(child).join(gone, F.col(reference) == F.col("_gone"), "left_semi").isEmpty():
            raise DeleteRefused(f"{child}.{reference} still refers to rows being deleted from {table}")
    new_wh, deleted = _rewrite_touched(wh, table, column, doomed, lambda rows: rows.join(doomed, F.col(column) == F.col("_gone"), "left_anti"), target)
    changes: list[tuple[str, int, int]] = [(table, deleted, new_wh.table(table).count())]
    for child, reference, rule in rules:
        if rule == "cascade":
            new_wh, more = delete_rows(new_wh, child, gone, target, reference)
            changes.extend(tuple(r) for r in more.collect())
        elif rule == "set_null":
            def clear(rows: DataFrame, reference: str = reference) -> DataFrame:
                return rows.join(gone.distinct(), rows[reference] == F.col("_gone"), "left").withColumn(
                    reference, F.when(F.col("_gone").isNull(), F.col(reference))).drop("_gone")

            new_wh, _ = _rewrite_touched(new_wh, child, reference, gone, clear, target)
            changes.append((child, 0, new_wh.table(child).count()))
    return new_wh, wh.spark.createDataFrame(changes, "table_name string, rows_deleted bigint, rows_remaining bigint")


def delete_admissions_before(wh: Warehouse, cutoff: "str | dt.date", target: str) -> tuple[Warehouse, DataFrame]:
    """Delete stays admitted before ``cutoff`` and, by cascade, their diagnoses, medications and labs.

    Rows that point at no existing stay are left alone; patients, doctors and
    departments are unchanged.  The four tables are rewritten as new versions
    below ``target``.  Returns the new warehouse and, per changed table, the
    rows deleted and remaining.
    """
    day = to_date_param(cutoff)
    doomed = wh.admissions.filter(F.col("admission_date") < F.lit(day)).select("admission_id")
    return delete_rows(wh, "admissions", doomed, target)


TRUNCATED_WITH_PATIENTS = ["patients", "admissions", "diagnoses", "medications", "lab_results"]


def truncate_patients(wh: Warehouse, target: str) -> tuple[Warehouse, DataFrame]:
    """Empty patients and every table depending on them; departments, doctors and the log keep their rows.

    The emptied tables are rewritten as empty versions below ``target``.
    Keys are always assigned after the table's current maximum, so the next
    rows loaded into an emptied table start again at 1.
    """
    new_wh = wh
    for t in TRUNCATED_WITH_PATIENTS:
        new_wh = new_wh.rewrite(t, wh.table(t).limit(0), target)
    rows = [(t, new_wh.table(t).count()) for t in WAREHOUSE_SCHEMAS]
    order = TRUNCATED_WITH_PATIENTS + [t for t in WAREHOUSE_SCHEMAS if t not in TRUNCATED_WITH_PATIENTS]
    rows.sort(key=lambda r: order.index(r[0]))
    return new_wh, wh.spark.createDataFrame(rows, "table_name string, rows_after bigint")
