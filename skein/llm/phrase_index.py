"""A positional inverted index of documents, and benchmark decontamination with it.

Documents are indexed in segments: for each word of a segment, the places where
it occurs.  A phrase is found by intersecting the lists of its words, shifted by
their offsets in the phrase, from the rarest word on.  With some slack the same
search finds words near each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skein.llm.common import saved, stored, stored_rows, utf8
from skein.session import read_table

SEGMENT_WORDS = 1 << 20
SLICE = 1 << 20
QUERY_WORDS = 1 << 20
# Windows, and places of their rarest words, that are checked at a time.
WINDOWS, CANDIDATES = 1 << 16, 1 << 21

# Words are runs of digits, lower-cased ASCII letters and all other characters beyond ASCII.
FOLD = bytes(i + 32 if 65 <= i <= 90 else i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")

# A document's row: where its words start in the segment, and how many.  A word's row: its places, as increments.
INDEX = "segment long, word string, doc_id {kind}, first long, n long, places binary"


def word_slices(text: memoryview) -> Iterator[list[bytes]]:
    """The words of a text, a bounded number at a time."""
    at = 0
    while at < len(text):
        gap = SEPARATOR.search(text, at + SLICE) if at + SLICE < len(text) else None
        stop = gap.end() if gap else len(text)
        yield bytes(text[at:stop]).translate(FOLD).split()
        at = stop


class Numbers(dict):
    """Numbers new words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def build_index(docs: DataFrame) -> DataFrame:
    """Index every row of ``docs`` (doc_id, text) and store the index; null and empty texts have no words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = (TaskContext.get().partitionId() << 32) - 1
        numbers, parts, rows, total = Numbers(), [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal numbers, parts, rows, total, segment
            segment += 1
            ids = np.concatenate([*parts, np.zeros(0, np.int32)])
            places = np.argsort(ids, kind="stable").astype("<i4")
            counts = np.bincount(ids, minlength=len(numbers)).astype(np.int64)
            ends = np.cumsum(counts)
            steps = np.diff(places, prepend=np.int32(0)).astype("<i4")
            starts = (ends - counts)[counts > 0]
            steps[starts] = places[starts]
            offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
            lists = pa.BinaryArray.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(steps)])
            docs, firsts, sizes = zip(*rows)
            n, m = len(rows), len(numbers)
            words = pa.array([*numbers], pa.binary()).cast(pa.string())
            for size, columns in (
                (n, (pa.nulls(n, pa.string()), pa.array(docs, doc_type), pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64()), pa.nulls(n, pa.binary()))),
                (m, (words, pa.nulls(m, doc_type), pa.nulls(m, pa.int64()), pa.array(counts), lists)),
            ):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, segment)), *columns], names=["segment", "word", "doc_id", "first", "n", "places"])
            numbers, parts, rows, total = Numbers(), [], [], 0

        for b in batches:
            doc_type = b.column("doc_id").type
            for doc, text in zip(b.column("doc_id").to_pylist(), utf8(b.column("text"))):
                first = total
                for words in word_slices(text):
                    parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                    total += len(words)
                rows.append((doc, first, total - first))
                if total >= SEGMENT_WORDS:
                    yield from flush()
        if rows:
            yield from flush()

    return stored(docs.select("doc_id", "text").mapInArrow(run, INDEX.format(kind=kind)), "phrase-index")


@dataclass
class Phrases:
    """Items as numbers of their words: those of item ``i`` are ``words[ends[i]:ends[i + 1]]``."""

    words: np.ndarray
    ends: np.ndarray
    items: pa.Array


def query_blocks(items: DataFrame) -> Iterator[tuple[Phrases, pa.Table]]:
    """All items that have words, in blocks of a bounded number of words, and each block's words with their numbers.

    Spark deals the items to blocks by hash, so only one block at a time is on
    the driver.
    """

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            split = [[w.decode() for part in word_slices(t) for w in part] for t in utf8(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("item_id"), pa.array(split, pa.list_(pa.string()))], names=["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    split = items.select("item_id", "text").mapInArrow(sized, f"item_id {kind}, words array<string>").where("size(words) > 0")
    split = saved(split)
    blocks = -(-(split.agg(F.sum(F.size("words"))).first()[0] or 0) // QUERY_WORDS)
    for block in range(blocks):
        here = split.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).toArrow()
        lists = here.column("words").combine_chunks()
        coded = lists.flatten().dictionary_encode()
        if len(coded):
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            numbers = pa.array(np.arange(len(coded.dictionary), dtype=np.int32))
            yield (
                Phrases(coded.indices.to_numpy().astype(np.int32), ends, here.column("item_id").combine_chunks()),
                pa.table({"word": coded.dictionary, "number": numbers}),
            )


def phrase_matches(phrases: Phrases, lists: list[np.ndarray], numbers: np.ndarray, first: np.ndarray, size: int, window: int, slack: int) -> np.ndarray:
    """Rows (item, first place, last place) of all matches of the phrases' windows in a segment.

    ``lists`` are the places of the words ``numbers``, ``first`` the places
    where documents start, and ``size`` is the segment's number of words.  All
    windows are searched together: from the places of each one's rarest word,
    the lists of its other words, shifted by their offsets, are intersected
    from rare to frequent.  Each word may be ``slack`` places off, the first
    place in reach counts, and a match lies within one document.
    """
    counts = np.zeros(max(int(phrases.words.max()), int(numbers.max(initial=0))) + 1, np.int64)
    counts[numbers] = [len(x) for x in lists]
    starts = np.cumsum(counts) - counts
    order = np.argsort(numbers)
    places = np.concatenate([*(lists[i] for i in order), np.zeros(0, np.int64)])
    # The lists turned round: which word lies at each place.
    lying = np.full(size + 1, -1, np.int32)
    lying[places] = np.repeat(numbers[order], counts[numbers[order]])
    doc_ends = np.append(first[1:], size)
    lengths = np.diff(phrases.ends)
    missing = np.append(0, np.cumsum(counts[phrases.words] == 0))
    out = [np.zeros((0, 3), np.int64)]
    for width in np.unique(np.minimum(lengths, window)).tolist():
        full = lengths >= window if width == window else lengths == width
        begins = np.repeat(full, np.maximum(lengths - width, 0) + 1)
        item = np.repeat(np.arange(len(lengths)), np.maximum(lengths - width, 0) + 1)[begins]
        new = np.append(True, item[1:] != item[:-1])
        inside = np.arange(len(item)) - np.maximum.accumulate(np.where(new, np.arange(len(item)), 0))
        at = phrases.ends[item] + inside
        there = missing[at + width] == missing[at]
        at, item = at[there], item[there]
        for low in range(0, len(at), WINDOWS):
            words = phrases.words[at[low : low + WINDOWS, None] + np.arange(width)]
            by_count = np.argsort(counts[words], axis=1, kind="stable")
            rarest = np.take_along_axis(words, by_count[:, :1], 1)[:, 0]
            found = counts[rarest]
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(found) // CANDIDATES)) + 1).tolist(), len(found)]
            for a, b in zip(cuts, cuts[1:]):
                w = np.repeat(np.arange(a, b), found[a:b])
                place = places[np.arange(len(w)) + np.repeat(starts[rarest[a:b]] - np.cumsum(found[a:b]) + found[a:b], found[a:b])]
                doc = np.searchsorted(first, place, "right") - 1
                begin, end = first[doc], doc_ends[doc]
                start, least, most = place - by_count[w, 0], place, place
                for k in range(1, width):
                    offset = by_count[w, k]
                    word, here = words[w, offset], np.full(len(w), -1)
                    for off in range(slack, -slack - 1, -1):
                        spot = start + offset + off
                        hit = (spot >= begin) & (spot < end)
                        hit[hit] = lying[spot[hit]] == word[hit]
                        here[hit] = spot[hit]
                    hit = here >= 0
                    w, begin, end, start, here = w[hit], begin[hit], end[hit], start[hit], here[hit]
                    least, most = np.minimum(least[hit], here), np.maximum(most[hit], here)
                out.append(np.stack([item[low + w], least, most], 1))
    return np.concatenate(out)


def find_windows(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """(segment, first, item_id, start, stop): where windows of ``window`` words of the items occur in documents.

    ``first`` names the document within its segment, start and stop are places
    in the segment.  Items with fewer words, but not none, are one window.
    ``slack`` lets each word be that many places off.  Overlapping matches of
    an item come as one.  Items are taken in blocks of about a million words,
    one pass over the index's lists of their words for each.
    """
    spark = index.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    out = None
    for phrases, words in query_blocks(items):
        sent = spark.sparkContext.broadcast(phrases)
        lists = index.join(F.broadcast(spark.createDataFrame(words)), "word").select("segment", "number", "first", "n", "places")
        docs = index.where("word is null and n > 0").select("segment", F.lit(None).cast("int").alias("number"), "first", "n", "places")

        def search(table: pa.Table) -> pa.Table:
            is_word = table.column("number").is_valid()
            found, rows = table.filter(is_word), table.filter(pc.invert(is_word))
            firsts, sizes = rows.column("first").to_numpy(), rows.column("n").to_numpy()
            first = np.sort(firsts)
            lists = [np.cumsum(np.frombuffer(p.as_buffer(), "<i4"), dtype=np.int64) for p in found.column("places")]
            spans = phrase_matches(sent.value, lists, found.column("number").to_numpy(), first, int((firsts + sizes).max()), window, slack)
            spans = spans[np.lexsort((spans[:, 2], spans[:, 1], spans[:, 0]))]
            item, start, stop = spans[:, 0], spans[:, 1], spans[:, 2] + 1
            doc = np.searchsorted(first, start, "right") - 1
            # Items follow each other far apart, so the furthest stop so far is the item's own.
            apart = item * (int(first[-1] + sizes.sum()) + 1)
            reach = np.maximum.accumulate(stop + apart) - apart
            new = np.ones(len(spans), bool)
            new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])
            last = np.append(new[1:], True)[: len(spans)]
            segment = np.full(int(new.sum()), table.column("segment")[0].as_py())
            arrays = [pa.array(segment), pa.array(first[doc[new]]), sent.value.items.take(pa.array(item[new])), pa.array(start[new]), pa.array(reach[last])]
            return pa.Table.from_arrays(arrays, names=["segment", "first", "item_id", "start", "stop"])

        schema = f"segment long, first long, item_id {kind}, start long, stop long"
        found = saved(lists.union(docs).groupBy("segment").applyInArrow(search, schema))
        out = found if out is None else out.union(found)
    if out is None:
        empty = index.select("segment", "first", F.lit(None).cast(kind).alias("item_id"), F.col("n").alias("start"), F.col("n").alias("stop"))
        return empty.limit(0)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    A word is hit if it lies in an occurrence of ``window`` consecutive words
    of a benchmark item; items_sha256 digests the ids of these items, sorted as
    text and joined by commas (items without an id are left out).
    """
    index = build_index(docs)
    matches = find_windows(index, benchmark, window)
    here = ["segment", "first"]
    before = W.partitionBy(*here).orderBy("start", "stop").rowsBetween(W.unboundedPreceding, -1)
    done = F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0)))
    hits = matches.withColumn("new", F.greatest(F.lit(0), F.col("stop") - done))
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    hits = hits.groupBy(*here).agg(F.sum("new").alias("hit"), ids.alias("items"))
    rows = index.where("word is null").select("segment", F.when(F.col("n") > 0, F.col("first")).alias("first"), "doc_id", "n")
    found = rows.join(hits, here, "left")
    return found.select(
        "doc_id",
        F.col("n").alias("n_words"),
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("hit", F.lit(0)) > 0).alias("contaminated"),
    )


def uncontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs."""
    rows = stored_rows(docs)
    found = contamination(rows.select(F.col("_row").alias("doc_id"), "doc.text"), benchmark, window)
    dirty = stored(found.where("contaminated").select(F.col("doc_id").alias("_row")), "contaminated")
    return rows.join(dirty, "_row", "left_anti").select("doc.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
