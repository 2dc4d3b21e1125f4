"""How far the values of new extracts have shifted from the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import length_of_stay
from carelake.operators.cleaning import clean_admissions, clean_lab_results, clean_patients
from carelake.sources.raw import read_extract
from carelake.warehouse import as_warehouse

TEXTS = {
    "patients": ["gender", "blood_type"],
    "admissions": ["admission_type", "discharge_disposition", "primary_diagnosis_code"],
    "lab_results": ["test_name"],
}


def _counted(rows: DataFrame, source: str, side: str) -> DataFrame:
    """Rows per value of every compared column; texts in ``text``, numbers in ``number``."""
    def value(name: str, test: Column, text: Column | None = None, number: Column | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"), test.alias("test_name"), (F.lit(None) if text is None else text).cast("string").alias("text"),
            F.round((F.lit(None) if number is None else number).cast("decimal(38,6)"), 3).alias("number"), F.lit(number is None).alias("is_text"))

    test = F.coalesce("test_name", F.lit("Unknown")) if source == "lab_results" else F.lit("")
    values = [value(name, F.lit(""), test if name == "test_name" else F.col(name)) for name in TEXTS[source]]
    if source == "admissions":
        values.append(value("length_of_stay", F.lit(""), number=length_of_stay()))
    if source == "lab_results":
        values.append(value("result_value", test, number=F.col("result_value")))
    keys = ["column_name", "test_name", "text", "number", "is_text"]
    return rows.select(F.inline(F.array(*values))).groupBy(*keys).agg(F.count(F.lit(1)).alias(side)).withColumn("source_name", F.lit(source))


def compare_values(extract: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Distance between the values of extract and warehouse rows, by table name.

    Texts: half the summed differences between the values' shares, null being
    a value.  Numbers: the largest difference between the shares of values up
    to any number (Kolmogorov-Smirnov), and whether it is more than chance
    and five percentage points explain; nulls are left out.  Rows are counted
    by value first, so a very frequent value costs one row.
    """
    counts = [_counted(rows, source, side) for side, tables in (("e", extract), ("w", stored)) for source, rows in tables.items()]
    group = ["source_name", "column_name", "test_name", "is_text"]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy(*group, "text", "number").agg(
        F.coalesce(F.sum("e"), F.lit(0)).alias("e"), F.coalesce(F.sum("w"), F.lit(0)).alias("w"))
    used = F.col("is_text") | F.col("number").isNotNull()
    totals = both.groupBy(*group).agg(
        F.sum(F.when(used, F.col("e")).otherwise(0)).alias("extract_values"), F.sum(F.when(used, F.col("w")).otherwise(0)).alias("warehouse_values"))
    up_to = Window.partitionBy(*group).orderBy("number")
    shares = both.filter(used).join(totals, group).filter("extract_values > 0 and warehouse_values > 0")
    gap = lambda e, w: F.abs(e / F.col("extract_values") - w / F.col("warehouse_values"))
    texts = shares.filter("is_text").groupBy(*group).agg((F.sum(gap(F.col("e"), F.col("w"))) / 2).alias("distance"))
    numbers = shares.filter("not is_text").withColumn("gap", gap(F.sum("e").over(up_to), F.sum("w").over(up_to))).groupBy(*group).agg(
        F.max("gap").alias("distance"))
    chance = 0.05 + 1.63 * F.sqrt(1 / F.col("extract_values") + 1 / F.col("warehouse_values"))
    return totals.join(texts.unionByName(numbers), group, "left").select(
        "source_name", "column_name", "test_name", "extract_values", "warehouse_values", "distance",
        F.when(~F.col("is_text") & F.col("distance").isNotNull(), F.col("distance") > chance).alias("shifted"))


def extract_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Shift of the extracts in ``folder`` against its warehouse tables, before they are loaded."""
    wh = as_warehouse(spark, folder)
    cleaners = {"patients": clean_patients, "admissions": clean_admissions, "lab_results": clean_lab_results}
    extract = {source: clean(read_extract(spark, folder, source)).filter("accepted") for source, clean in cleaners.items()}
    return compare_values(extract, {source: wh.table(source) for source in cleaners})
