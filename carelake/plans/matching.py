"""Extract patients who are probably in the warehouse already, under another id or spelling."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.exprs import strip
from carelake.functions.parsing import parse_date
from carelake.sources.raw import read_extract
from carelake.warehouse import as_warehouse, shared_work_dir

FIELDS = ["first_name", "last_name", "date_of_birth"]

#: Accented small letters up to U+024F and the plain letters below them.
ACCENTS = {chr(i): base for i in range(0xDF, 0x250) for base in unicodedata.normalize("NFD", chr(i))[:1]
           if base != chr(i) and chr(i) == chr(i).lower()}


def plain_name(name: "Column | str") -> Column:
    """The name in small letters without accents or surrounding white space; null when blank."""
    plain = F.translate(F.regexp_replace(F.lower(strip(name)), r"\p{M}", ""), "".join(ACCENTS), "".join(ACCENTS.values()))
    return F.when(plain != "", plain)


def _shortened(name: str) -> Column:
    """The name itself and each way to leave out one letter; near names have one in common."""
    letters = F.sequence(F.lit(0), F.length(name))
    return F.array_distinct(F.transform(letters, lambda k: F.when(k == 0, F.col(name)).otherwise(
        F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))))))


def _one_slip(a: str, b: str) -> Column:
    """Whether the names differ by one letter added, dropped or changed, or by two neighbours swapped."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(places, lambda k: F.concat(
        F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)), F.substring(a, k + 2, F.length(a))) == F.col(b))
    return (F.col(a) != F.col(b)) & ((F.levenshtein(a, b) == 1) | swapped)


def match_people(new: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs that agree in two of name, surname and birth date, and at least nearly in the third.

    ``new`` has extract_seq, ``known`` patient_id, both the three fields; a
    null agrees with nothing.  Birth dates nearly agree with day and month
    swapped.  Every way to agree is one equality join, so no group of people
    who share a name is compared pair by pair.  Both sides are sorted and
    merged: they grow with the population, and the shortened names take far
    more room than Spark expects when it decides to broadcast a table.

    A pair's probability is learned from the tables: chance alone would let
    so many pairs agree in the same fields, given how frequent each value is,
    and the pairs found beyond that number are matches.  It is never below a
    half, as these pairs are worth a look even where names are very common.
    """
    shared_work_dir(new.sparkSession)
    new = new.select("extract_seq", *FIELDS).distinct()
    theirs = known.select("patient_id", *[F.col(c).alias(f"_{c}") for c in FIELDS]).hint("merge")
    first, last, born = FIELDS
    same = {c: F.col(c) == F.col(f"_{c}") for c in FIELDS}
    swapped = F.try_to_date(F.date_format(born, "yyyy-dd-MM"), "yyyy-MM-dd")
    pair = lambda near: [F.lit(near).alias("near"), "extract_seq", "patient_id"]
    found = new.join(theirs, same[first] & same[last] & same[born]).select(pair(""))
    found = found.union(new.withColumn("_swapped", swapped).filter(F.col("_swapped") != F.col(born)).join(
        theirs, same[first] & same[last] & (F.col("_swapped") == F.col(f"_{born}"))).select(pair(born)))
    for near, equal in ((first, last), (last, first)):
        present = theirs.join(new.select(equal, born).distinct().hint("merge"), same[equal] & same[born], "left_semi")
        spelled = present.withColumn("_part", F.explode(_shortened(f"_{near}")))
        met = new.withColumn("part", F.explode(_shortened(near))).join(spelled.hint("merge"), same[equal] & same[born] & (F.col("part") == F.col("_part")))
        found = found.union(met.filter(_one_slip(near, f"_{near}")).select(pair(near)).distinct())
    found = found.checkpoint()

    def by_chance(field: str) -> float:
        """Share of all pairs of a new and a known person that agree in ``field``."""
        ours = new.groupBy(field).agg(F.count(F.lit(1)).alias("n"))
        other = theirs.groupBy(f"_{field}").agg(F.count(F.lit(1)).alias("m"))
        return ours.join(other.hint("merge"), same[field]).agg(F.coalesce(F.sum(F.col("n").cast("double") * F.col("m")), F.lit(0.0))).first()[0] / pairs

    pairs = max(1.0, float(new.count()) * known.count())
    shares = {field: by_chance(field) for field in FIELDS}
    probability = F.lit(0.5)
    for row in found.groupBy("near").agg(F.count(F.lit(1)).alias("n")).collect():
        expected = pairs
        for field in FIELDS:
            expected *= 1.0 if field == row["near"] else shares[field]
        probability = F.when(F.col("near") == row["near"], F.lit(max(0.5, 1 - expected / row["n"]))).otherwise(probability)
    return found.select("extract_seq", "patient_id", probability.alias("match_probability"))


def match_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the patient extract with the stored patients they probably describe; source ids play no part."""
    people = lambda rows, born: rows.withColumns({"first_name": plain_name("first_name"), "last_name": plain_name("last_name"), "date_of_birth": born})
    new = people(read_extract(spark, folder, "patients"), parse_date("date_of_birth"))
    return match_people(new, people(as_warehouse(spark, folder).patients, F.col("date_of_birth")))
