"""Personal data in texts: fixed formats first, then what stands where they stand.

Four formats (email, IP address, payment card, phone) give certain finds.
These seed a bootstrap.  The words around a find, together with the find's
shape or its coarse class, are lexical patterns; patterns and the values seen in them form a
graph.  Spark scores both sides in turn: a pattern by the share of its values
that belong to a kind, an unknown value by the patterns it stands in, each as
heavy as its certain values are many.  A pattern whose share is surely high,
given how few values speak for it, turns the unknown values it holds into finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.frames import settled
from carelake.llm.text_arrays import flat_text, text_slices

SLICE_BYTES = 4 << 20
KINDS = ("email", "ip", "card", "phone")
#: Characters of an email address before its @.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]+")
#: Values that may be personal data though no format fits: long numbers in any grouping, and words with an @.
_NUMBER = re.compile(r"[0-9](?:[ ().:/-]{0,3}[0-9])+")
_AT = re.compile(r"[^\s@]*@[^\s@]*")
_WORD = re.compile(r"\S+")
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[64, *range(48, 58)]] = True

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """True when the check digit of a card number is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Emails, IP addresses, cards and phones by format: start, end and kind, in order."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        run = text[free:at][-1024:]
        local = len(run) - len(run.rstrip(_LOCAL))
        if local == 1024:
            local = at - free - len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append((at - local, domain.end(), "email"))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for kind, pattern, least, most in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
        for match in pattern.finditer(text):
            digits = "".join(_DIGITS.findall(match[0]))
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((*match.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _open_values(text: str, spans: list[Span]) -> list[Span]:
    """Values without a certain kind: long numbers and words with an @ that touch no certain span.

    Numbers as long as a card's are left out if their check digit is wrong.
    """
    out = []
    for pattern in (_NUMBER, _AT):
        for match in pattern.finditer(text):
            start, end = match.span()
            digits = "".join(_DIGITS.findall(match[0])) if pattern is _NUMBER else ""
            fits = pattern is _AT or 7 <= len(digits) <= 13 or (14 <= len(digits) <= 19 and passes_luhn(digits))
            if fits and not any(a < end and start < b for a, b, _ in spans):
                out.append((start, end, ""))
    return out


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The value's shape with the word before, the two words before, and the word after it; and its class with two words.

    The class is coarse, so that a value is found in a known place even if no
    certain one is written like it.  It needs two words around it to be sure.
    """
    shape = _DIGITS.sub(lambda m: f"9{len(m[0])}" if len(m[0]) > 4 else "9", re.sub("[^\\W\\d_]+", "a", text[start:end].lstrip("+")))
    before = _WORD.findall(text[max(0, start - 80) : start].lower())[-2:]
    after = _WORD.findall(text[end : end + 40].lower())[:1]
    kind = "@" if "@" in text[start:end] else "long" if sum(map(str.isdigit, text[start:end])) > 13 else "number"
    near = _WORD.findall(text[max(0, start - 80) : start].rstrip("(").lower())[-2:]
    wide = [f"{' '.join(near)} <{kind}>"] if len(near) == 2 else []
    wide += [f"{near[-1]} <{kind}> {w}" for w in after if near]
    return [f"{' '.join(before[-n:])} <{shape}" for n in (1, 2) if len(before) >= n] + [f"{shape}> {w}" for w in after] + wide


_FOUND = "doc_id long, spans array<struct<start:int,end:int,kind:string>>, seen array<struct<start:int,end:int,kind:string,value:string,patterns:array<string>>>"


def _read_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    seen = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    for part in text_slices(batches, "text", SLICE_BYTES):
        data, offsets = flat_text(part.column("text"))
        marked = np.diff(np.searchsorted(np.flatnonzero(_MARKS[data]), offsets)) > 0
        certain, values = [[] for _ in marked], [[] for _ in marked]
        for i in np.flatnonzero(marked).tolist():
            text = part.column("text")[i].as_py()
            certain[i] = certain_spans(text)
            values[i] = [(a, b, kind or None, text[a:b], _patterns(text, a, b)) for a, b, kind in certain[i] + _open_values(text, certain[i])]
        named = lambda rows, kind: pa.array([[dict(zip((f.name for f in kind), r)) for r in row] for row in rows], pa.list_(kind))
        row = [part.column("row")] if "row" in part.schema.names else []
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), named(certain, span), named(values, seen), *row], names=["doc_id", "spans", "seen", "row"][: 3 + len(row)])


def _surely(share: Column, n: Column, z: float = 1.28) -> Column:
    """What a share seen in ``n`` values reaches with a certainty of nine in ten (Wilson's lower bound)."""
    spread = F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) - z * spread) / (1 + z * z / n)


def _reliable_patterns(seen: DataFrame, rounds: int, confidence: float) -> DataFrame:
    """Patterns whose values are of one kind: pattern, kind."""
    seeds = [F.max((F.coalesce("kind", F.lit("")) == k).cast("double")).alias(k) for k in KINDS]
    edges = settled(seen.select("value", "kind", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(*seeds))
    known = sum((F.col(k) for k in KINDS), F.lit(0.0)) > 0
    edges, scores = edges.withColumn("known", known), None
    for _ in range(rounds):
        values = edges if scores is None else edges.join(scores, "value", "left").select(
            "pattern", "value", "known", *(F.when(F.col("known"), F.col(k)).otherwise(F.coalesce(f"new_{k}", F.lit(0.0))).alias(k) for k in KINDS))
        shares = values.groupBy("pattern").agg(*(F.avg(k).alias(f"p_{k}") for k in KINDS), F.sum(F.col("known").cast("long")).alias("certain"))
        patterns = settled(shares.where("certain > 0"))
        held = edges.where("not known").select("pattern", "value").join(patterns, "pattern").groupBy("value")
        scores = settled(held.agg(*((F.sum(F.col(f"p_{k}") * F.col("certain")) / F.sum("certain")).alias(f"new_{k}") for k in KINDS)))
    kinds = F.array(*(F.when(_surely(F.col(f"p_{k}"), F.col("certain")) >= confidence, F.lit(k)) for k in KINDS))
    return settled(patterns.select(F.col("pattern").alias("reliable"), F.explode(F.array_compact(kinds)).alias("found")))


def find_personal_data(docs: DataFrame, carry: tuple[str, ...] = (), rounds: int = 3, confidence: float = 0.7) -> DataFrame:
    """Personal data of every whole text: doc_id, certain and spans.

    Both are arrays of (start, end, kind) in code points, the end exclusive, by
    start and then kind.  ``certain`` follows from the formats alone; ``spans``
    adds values found through patterns in which a kind's share of the values is
    surely at least ``confidence``; four certain values and no other suffice.  Null and empty texts have none.
    ``carry`` names columns of ``docs`` to return in a struct named ``row``.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *([F.struct(*carry).alias("row")] if carry else []))
    schema = _FOUND + (f", row {source.schema['row'].dataType.simpleString()}" if carry else "")
    read = settled(source.mapInArrow(_read_texts, schema).withColumn("row_id", F.monotonically_increasing_id()))
    seen = read.select("row_id", F.explode("seen").alias("s")).select("row_id", "s.*")
    patterns = _reliable_patterns(seen, rounds, confidence)
    open_ = seen.where("kind is null").select("row_id", "start", "end", F.explode("patterns").alias("reliable")).join(patterns, "reliable")
    more = open_.select("row_id", F.struct("start", "end", F.col("found").alias("kind")).alias("span")).groupBy("row_id").agg(F.collect_set("span").alias("more"))
    place = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"].alias("kind"))
    every = F.concat("spans", F.coalesce("more", F.expr("array()").cast("array<struct<start:int,end:int,kind:string>>")))
    ordered = F.transform(F.sort_array(F.transform(every, place)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return read.join(settled(more), "row_id", "left").select("doc_id", F.col("spans").alias("certain"), ordered.alias("spans"), *(["row"] if carry else []))


def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``spans`` of each ``text`` by their kind in square brackets; an overlap goes to the first span."""
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            parts, at = [], 0
            for span in spans or []:
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
                at = max(at, span["end"])
            texts.append("".join([*parts, text[at:]]) if parts else text)
        columns = {name: batch.column(name) for name in batch.schema.names if name != "spans"} | {"text": pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("certain")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
