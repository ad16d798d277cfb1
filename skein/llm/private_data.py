"""Personal data: formal identifiers, and further ones learnt from the words around them.

Emails, IP addresses, payment cards and phone numbers that follow a format are
found directly.  They are the seeds of a bootstrapped extraction: the words in
front of seeds become lexical patterns, patterns and identifiers are scored on
the graph of who occurs with whom in a few rounds, and patterns that mostly
introduce known identifiers reveal others with no valid format.  These are
seeds for further patterns in the next round.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skein.llm.common import saved, with_row_key
from skein.session import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
DIGIT_OR_AT = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
WORD = re.compile(r"[^\W\d_]+")

SPAN = "struct<kind:string,start:int,end:int>"
LEAD = "struct<pattern:string,item:string,kind:string,start:int,end:int>"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def formal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all well-formed identifiers by kind, then start; code points, end exclusive."""
    found, free = [], 0
    for m in MAIL_HOST.finditer(text):
        free = max(free, text.rfind("@", free, m.start()) + 1)
        before = text[free : m.start()]
        name = len(before) - len(before.rstrip(LOCAL))
        if name:
            found.append(("email", m.start() - name, m.end()))
            free = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def leads(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, str, str, int, int]]:
    """Identifier-like items with the two words in front of them: (pattern, item hash, kind or empty, start, end).

    Items are the known spans and all other pieces between white space that
    hold a digit or an @ and at least five characters.
    """
    spans = sorted((a, b, kind) for kind, a, b in known)
    items, at, k = [(a, b, kind) for a, b, kind in spans], 0, 0
    while m := DIGIT_OR_AT.search(text, at):
        while k < len(spans) and spans[k][1] <= m.start():
            k += 1
        if k < len(spans) and spans[k][0] <= m.start():
            at = spans[k][1]
            continue
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        end = s.start() if (s := SPACE.search(text, m.end())) else len(text)
        at = end
        while start < end and not text[start].isalnum():
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if end - start >= 5 and not any(a < end and b > start for a, b, _ in spans[max(0, k - 1) : k + 2]):
            items.append((start, end, ""))
    out = []
    for a, b, kind in items:
        words = WORD.findall(text[max(0, a - 60) : a].lower())[-2:]
        if len(words) == 2:
            name = hashlib.blake2b(text[a:b].encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()
            out.append((" ".join(words), name, kind, a, b))
    return out


def scan(docs: DataFrame, key: str = "_row") -> DataFrame:
    """(key, doc_id, base, leads): the formal identifiers of each text and all items with their patterns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        lead = pa.struct([("pattern", pa.string()), ("item", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for b in batches:
            base, more = [], []
            for text in b.column("text").to_pylist():
                found = formal_spans(text or "")
                base.append([dict(zip(("kind", "start", "end"), x)) for x in found])
                more.append([dict(zip(("pattern", "item", "kind", "start", "end"), x)) for x in leads(text or "", found)])
            yield pa.RecordBatch.from_arrays(
                [b.column(key), b.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(more, pa.list_(lead))],
                names=[key, "doc_id", "base", "leads"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(key, "doc_id", "text").mapInArrow(run, f"{key} long, doc_id {kind}, base array<{SPAN}>, leads array<{LEAD}>")


def trusted_patterns(found: DataFrame, rounds: int = 3, min_seeds: int = 3, min_trust: float = 0.7) -> DataFrame:
    """Score the graph of patterns and items; return (pattern, kind) of those to trust.

    found: (pattern, item, kind), kind empty for unknown items.  A well-formed
    identifier is a seed worth 1.  In each round a pattern's trust is the mean
    worth of its distinct items, and patterns with ``min_seeds`` distinct seeds
    and a trust of ``min_trust`` are trusted.  An unknown item that they
    introduce is a seed for all other patterns in the next round, worth the
    trust of the best one; no pattern gains by what only it introduces.  Each
    pattern speaks for one kind, the commonest among its seeds.
    """
    edges = saved(found.groupBy("pattern", "item").agg(F.max("kind").alias("kind")))
    sizes = saved(edges.groupBy("pattern").agg(F.count("*").alias("items")))
    unknown = edges.where("kind = ''").drop("kind")
    known = edges.where("kind != ''").groupBy("pattern", "kind").agg(F.count("*").alias("n"), F.count("*").cast("double").alias("worth"))
    known = seeds = saved(known)
    for left in reversed(range(rounds)):
        voice = seeds.groupBy("pattern").agg(F.max_by("kind", F.struct("n", "kind")).alias("speaks"), F.sum("n").alias("n"), F.sum("worth").alias("worth"))
        voice = voice.where(F.col("n") >= min_seeds).join(sizes, "pattern").withColumn("trust", F.col("worth") / F.col("items"))
        good = saved(voice.where(F.col("trust") >= min_trust).select("pattern", "speaks", "trust"))
        if not left:
            break
        by = unknown.join(good, "pattern").select("item", F.struct("trust", "pattern", "speaks").alias("by"))
        by = by.withColumn("place", F.row_number().over(W.partitionBy("item").orderBy(F.desc("by")))).where("place <= 2")
        by = by.groupBy("item").agg(F.max("by").alias("best"), F.min("by").alias("second"))
        other = F.when(F.col("best.pattern") != F.col("pattern"), F.col("best")).when(F.col("second.pattern") != F.col("pattern"), F.col("second"))
        more = unknown.join(by, "item").select("pattern", other.alias("by")).where("by is not null")
        more = more.groupBy("pattern", F.col("by.speaks").alias("kind")).agg(F.count("*").alias("n"), F.sum("by.trust").alias("worth"))
        seeds = known.unionByName(more).groupBy("pattern", "kind").agg(F.sum("n").alias("n"), F.sum("worth").alias("worth"))
    return good.select("pattern", F.col("speaks").alias("kind"))


def find_private_data(docs: DataFrame, **trust) -> DataFrame:
    """All identifiers of every document: (doc_id, base, spans), each a list of (kind, start, end).

    One row per input row; null and empty texts have empty lists.  ``base``
    holds the well-formed identifiers, ``spans`` these and the ones that
    trusted patterns reveal.  Lists are sorted by kind (email, ip, card,
    phone), then start.  ``trust``: see :func:`trusted_patterns`.
    """
    found = saved(scan(with_row_key(docs)))
    lead = found.select("_row", F.explode("leads").alias("x")).select("_row", "x.*")
    good = trusted_patterns(lead.select("pattern", "item", "kind"), **trust)
    more = (
        lead.where("kind = ''")
        .join(good.withColumnRenamed("kind", "speaks"), "pattern")
        .groupBy("_row")
        .agg(F.collect_set(F.struct(F.col("speaks").alias("kind"), "start", "end")).alias("more"))
    )
    every = F.concat("base", F.coalesce("more", F.expr(f"cast(array() as array<{SPAN}>)")))
    keyed = F.transform(every, lambda x: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("k"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    in_order = F.transform(F.array_sort(keyed), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return found.join(more, "_row", "left").select("doc_id", "base", in_order.alias("spans"))


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the well-formed spans and all spans as text.

    Spans are written kind:start:end, joined by commas, by kind and start.
    """
    found = find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda c: F.array_join(F.transform(c, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans")
    )
