"""Classifiers by held-out accuracy, packing and archives by exact round trips, and the whole pipeline."""

import base64
import gzip
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
from skein.llm import packing, quality, tokens, toxicity, warc
from skein.llm.tokens import WordEncoder
from skein.session import read_table
from tokenizers import Tokenizer

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("job, label, least", [(toxicity.toxicity_scores, "toxic", 0.93), (quality.quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, job, label, least):
    rows = job(spark, SMALL).join(read_table(spark, SMALL, "labels"), "doc_id", "left").collect()
    assert len(rows) == read_table(spark, SMALL, "documents").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    tested = [r for r in rows if r["held_out"] and r[label] is not None]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % (4 if label == "toxic" else 5) == (2 if label == "toxic" else 0) for r in tested)
    assert np.mean([r["predicted"] == r[label] for r in tested]) >= least


@pytest.mark.parametrize("job", [toxicity.toxicity_scores, quality.quality_scores])
def test_scores_of_odd_tables(spark, tables, job):
    assert job(spark, tables).where("score between 0 and 1").count() == read_table(spark, tables, "documents").count()


def test_scoring_without_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "a text " * 90_000)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_texts(docs, quality.fitted(docs, labels)).count() == 3
    assert quality.good_documents(docs, labels).columns == docs.columns


def test_unseen_spelling_shares_its_parts():
    # Made-up insults of a made-up language.
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    text = lambda bad: " ".join([*rng.choice(words, 30), *bad])
    texts = [text(["zorkul", "zorkuls"]) for _ in range(60)] + [text([]) for _ in range(60)]
    model = toxicity.train(texts, np.repeat([1, 0], 60), 0.5)
    score = lambda t: model.score(memoryview(t.encode()))
    assert score(text(["zorkulx", "xzorkul"])) > 0.5 > score(text([]))


def test_network_slopes():
    net = quality.train(["ab c" * 300, "x" * 900], np.array([0, 1]), 0.5, epochs=1)
    chunks, filled = next(quality.chunked(memoryview(b"some words, and more of them " * 40)))
    labels = np.ones(len(chunks), np.float32)
    loss = lambda: float(np.log1p(np.exp(-net.logits(chunks, filled).astype(float))).mean())
    slopes = quality.gradients(net, chunks, filled, labels)
    for name in ("embed", "left", "right", "dense", "out", "bias"):
        values, slope = getattr(net, name), slopes[name]
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        keep = values[at]
        values[at] = keep + 1e-2
        high = loss()
        values[at] = keep - 1e-2
        low = loss()
        values[at] = keep
        assert (high - low) / 2e-2 == pytest.approx(slope[at], rel=0.15, abs=1e-4), name


def test_word_ids_equal_the_tokenizer():
    path = packing.default_tokenizer()
    texts = ["", " ", "Hello, world... it's I'LL été ÉTÉ, Straße ŉ Ǆ x́ İstanbul ΟΔΟΣ.", "a\x1cb\x85c d\n\n12 ab1, <|endoftext|> 你好. ", "the The THE, the, the." * 3]
    whole = Tokenizer.from_file(path)
    encoder = WordEncoder(path)
    for _ in range(2):
        got = encoder.encode([memoryview(t.encode()) for t in texts])
        assert [x.tolist() for x in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_word_ids_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT", 20)
    monkeypatch.setattr(tokens, "GROUP_BYTES", 50)
    path = packing.default_tokenizer()
    texts = [f"Often, word{i} often! x{i % 7} été{i} ÉTÉ, plain" + " tail" * (i % 30) for i in range(60)]
    got = WordEncoder(path).encode([memoryview(t.encode()) for t in texts])
    assert [x.tolist() for x in got] == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_round_trip(spark, tables):
    from skein.llm.common import saved, with_row_key

    docs = with_row_key(read_table(spark, tables, "documents").select("doc_id", "text"))
    pieces = saved(packing.token_pieces(docs, packing.default_tokenizer(), with_ids=True))
    whole = Tokenizer.from_file(packing.default_tokenizer())
    found = defaultdict(list)
    for r in pieces.orderBy("start").collect():
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        assert r["start"] == len(found[r["_row"]])
        found[r["_row"]] += r["ids"]
    for r in docs.collect():
        assert found[r["_row"]] == whole.encode(r["text"] or "", add_special_tokens=False).ids + [2]
    packed = packing.pack(pieces.drop("ids")).collect()
    assert len(packed) == pieces.count()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.LENGTH
    assert sum(r["length"] for r in packed) > 0.97 * packing.LENGTH * (len(sequences) - 1)


def test_patterns_meet_the_demand():
    rng = np.random.default_rng(3)
    for scale in (0, 1, 3, 1000):
        demand = rng.integers(0, scale + 1, packing.CLASSES)
        patterns = packing.cutting_patterns(demand)
        assert all((np.arange(1, packing.CLASSES + 1) * p).sum() <= packing.CLASSES for p, _ in patterns)
        assert np.array_equal(sum((p * n for p, n in patterns), np.zeros(packing.CLASSES, int)), demand)
    demand = (1e4 * np.exp(-np.arange(packing.CLASSES) / 50)).astype(int)
    bins = sum(n for _, n in packing.cutting_patterns(demand))
    assert bins <= 1.01 * (np.arange(1, packing.CLASSES + 1) * demand).sum() / packing.CLASSES + 2


def test_packing_nothing(documents):
    assert packing.packed_documents(documents([]), packing.default_tokenizer()).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/ü\r\nX: y", "<p>same</p>"), (7, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (None, "u", "ä\r\n\r\nb"), (5, "u", "<p>same</p>"), (6, "v", "x" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path / "out"))
    found = {(r["page_id"]): r for r in warc.read_records(index, "bigint", payload=True).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        data, r = (html or "").encode(), found[i]
        assert r["payload_bytes"] == len(data) and r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["payload"] == (data if r["record_type"] == "response" else b"")
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {1: 7, 5: 7, 3: 4}
    some = index.where("url = 'v'")
    assert [r["page_id"] for r in warc.read_records(some, "bigint").collect()] == [6]
    for name in os.listdir(tmp_path / "out"):
        assert gzip.decompress((tmp_path / "out" / name).read_bytes()).startswith(b"WARC/1.1\r\n")
    large = {r["page_id"]: r["record_type"] for r in warc.read_records(warc.write_archives(pages, str(tmp_path / "two"), min_bytes=12), "bigint").collect()}
    assert set(large.values()) == {"response"}


def test_text_ids_of_pages_come_back(spark, tmp_path):
    ids = ["site:1", "site:2", "", None, "a>b ü", "%3A"]
    pages = spark.createDataFrame([(i, "u", "same") for i in ids], "page_id string, url string, html string")
    rows = warc.read_records(warc.write_archives(pages, str(tmp_path / "out"))).collect()
    assert Counter(r["page_id"] for r in rows) == Counter(ids)
    assert {r["refers_to"] for r in rows if r["record_type"] == "revisit"} == {"site:2"}


def test_requests_join_neighbours():
    rows = [(0, 10), (10, 5), (15 + warc.GAP, 5), (10 * warc.GAP, 7), (10 * warc.GAP, 7)]
    assert [(a, b, len(m)) for a, b, m in warc.ranges(rows)] == [(0, 20 + warc.GAP, 3), (10 * warc.GAP, 10 * warc.GAP + 7, 2)]


def test_archive_report_covers_odd_pages(spark, tables):
    pages = read_table(spark, tables, "pages").collect()
    got = warc.archive_report(spark, tables).collect()
    assert Counter((r["page_id"], r["payload_bytes"]) for r in got) == Counter((r["page_id"], len((r["html"] or "").encode())) for r in pages)
    assert sum(r["record_type"] == "response" for r in got) == len({r["html"] or "" for r in pages})


def test_pipeline_stages(spark, tables):
    docs = read_table(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), docs.schema)
        assert 0 < docs.count() < before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id", "start").distinct().count() <= packed.count()
    assert packed.where("start = 0").count() == docs.count()
