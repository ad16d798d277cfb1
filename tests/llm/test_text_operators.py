"""Operators on documents against brute-force versions, on odd tables and on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from skein.llm import exact_dedup, line_dedup, phrase_index, private_data, quality, sharding, simhash, warc
from skein.session import read_table

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and plain_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append((kind, m.start(), m.end()))
    return out


# Made-up identifiers, among them malformed and overlapping ones.
ODD_TEXTS = [
    "a@b.c@d.e x@y.z.", "@a.b c@d", "%a.b+c@x-y.co.uk,q@r.s@t.u", "é1.2.3.4.5.6.7.8 300.1.1.1 0001.002.3.255",
    "4539 1488 0343 6467 4539-1488-0343-6467 1 2 3", "+1 (555) 010-9999 ++49 30 1234567- +1", "12.5 1.2.3.4", "", " ",
    "call +4539148803436467 now", "1.2.3.4@5.6.7.8", "5 4539148803436467",
]


def test_formal_identifiers_match_the_patterns(spark, tables):
    texts = ODD_TEXTS + [r[0] or "" for r in read_table(spark, tables, "documents").select("text").collect()]
    for t in texts:
        assert private_data.formal_spans(t) == plain_spans(t), t[:200]


def test_long_runs_take_linear_time():
    for t in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "@a" * 100_000, "a1" * 150_000):
        private_data.leads(t, private_data.formal_spans(t))


def test_patterns_learnt_from_known_identifiers_reveal_others(documents):
    # Made-up contact lines; the last address has no valid host.
    known = [(i, f"You can please write {'abcdef'[i]}{i}@mail.example.com today") for i in range(6)]
    docs = documents([*known, (6, "Now please write someone42 at once"), (7, "the year 19999 was fine"), (8, None), (8, "")])
    found = {(r["doc_id"], len(r["base"])): [tuple(x) for x in r["spans"]] for r in private_data.find_private_data(docs).collect()}
    assert found[6, 0] == [("email", 17, 26)]
    assert found[7, 0] == [] and found[8, 0] == []
    assert found[0, 1] == [("email", 21, 40)]


def test_patterns_are_trusted_by_other_evidence_only(spark):
    # Made-up items: a third of the versions look like addresses, and two patterns share their unknown items.
    rows = [("release version", f"ip{k}", "ip") for k in range(4)] + [("release version", f"v{k}", "") for k in range(7)]
    rows += [(p, f"{p}{k}", "ip") for p in ("first build", "second build") for k in range(4)]
    rows += [(p, f"b{k}", "") for p in ("first build", "second build") for k in range(7)]
    # Found items are seeds of a pattern without well-formed ones, and what that finds of the next.
    rows += [("write to", f"mail{k}", "email") for k in range(60)] + [("write to", f"name{k}", "") for k in range(4)]
    rows += [("ask for", f"name{k}", "") for k in range(4)] + [("ask for", "nick0", "")]
    rows += [("talk with", x, "") for x in ("name0", "name1", "name2", "nick0")] + [("sum of", "name0", ""), ("sum of", "12345", "")]
    found = spark.createDataFrame(rows, "pattern string, item string, kind string")
    good = lambda **how: {tuple(r) for r in private_data.trusted_patterns(found, **how).collect()}
    assert good(rounds=1) == {("write to", "email")}
    assert good() == {("write to", "email"), ("ask for", "email"), ("talk with", "email")}


def test_private_data_report_covers_every_row(spark, tables):
    rows = private_data.private_data_report(spark, tables).collect()
    want = Counter()
    for r in read_table(spark, tables, "documents").collect():
        spans = plain_spans(r["text"] or "")
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        want[(r["doc_id"], *(sum(s[0] == k for s in spans) for k in KINDS), hashlib.sha256(text.encode()).hexdigest())] += 1
    assert Counter(tuple(r)[:6] for r in rows) == want


def plain_contamination(texts, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[i : i + window])].add(str(item))
    sizes = {len(w) for w in windows}
    for doc, text in texts:
        w, hit, ids = words(text), set(), set()
        for size, i in itertools.product(sizes, range(len(w))):
            if i + size <= len(w) and (found := windows.get(tuple(w[i : i + size]))):
                hit.update(range(i, i + size))
                ids |= found
        yield doc, len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def test_contamination_matches_brute_force(spark, tables, documents):
    items = [(1, "One two three four five six seven eight nine ten eleven"), (2, "tiny item"), (12, "TINY-item"), (3, ""), (4, None), (5, "A b c d e f g h i j k l")]
    texts = [
        (1, "zero one two three four five six seven eight nine ten eleven twelve"), (2, "a tiny, item tiny item"), (3, None), (3, ""),
        (4, "one two three four five"), (5, "six seven eight nine ten eleven"), (None, "a b c d e f g h i j x b c d e f g h i j k l m"),
        (1, "zero one two three four five six seven eight nine ten eleven twelve"), (9, "tiny"), (10, "item"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = Counter(map(tuple, phrase_index.contamination(documents(texts), benchmark).collect()))
    assert got == Counter(plain_contamination(texts, items, 10))
    docs, benchmark = (read_table(spark, tables, t) for t in ("documents", "benchmark"))
    want = plain_contamination([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in benchmark.select("item_id", "text").collect()], 10)
    assert Counter(map(tuple, phrase_index.contamination(docs, benchmark).collect())) == Counter(want)


def test_phrases_in_slices_segments_and_blocks(spark, documents, monkeypatch):
    texts = [(i, "left right " * i + "needle in a hay stack") for i in range(30)]
    items = spark.createDataFrame([(1, "in a hay"), (2, "right needle")], "item_id long, text string")
    want = Counter(map(tuple, phrase_index.contamination(documents(texts), items).collect()))
    monkeypatch.setattr(phrase_index, "QUERY_WORDS", 2)
    assert Counter(map(tuple, phrase_index.contamination(documents(texts), items).collect())) == want
    monkeypatch.setattr(phrase_index, "SLICE", 7)
    assert [w for part in phrase_index.word_slices(memoryview(b"Abc, def ghi-jkl mnopqrst uv")) for w in part] == b"abc def ghi jkl mnopqrst uv".split()


def test_proximity_matches(spark, documents):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    index = phrase_index.build_index(documents([(1, "red and green blue"), (2, "red a b c green d blue"), (3, "red green blue")]))
    near = lambda slack: {tuple(r) for r in phrase_index.find_windows(index, items, slack=slack).select("first", "start", "stop").collect()}
    assert len(near(0)) == 1 and len(near(1)) == 2


def test_proximity_matches_at_the_start_of_a_document(spark, documents):
    items = spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")
    index = phrase_index.build_index(documents([(1, "one alpha"), (2, "alpha beta")]).coalesce(1))
    for slack in (0, 1):
        assert [tuple(r) for r in phrase_index.find_windows(index, items, slack=slack).select("first", "start", "stop").collect()] == [(2, 2, 4)]


@pytest.mark.parametrize("slack", [0, 2])
def test_windows_match_a_word_by_word_search(spark, documents, monkeypatch, slack):
    rng = random.Random(slack)
    word = lambda: "abcdefgh"[min(7, int(rng.expovariate(0.6)))]
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(25)]
    items = [" ".join(word() for _ in range(rng.randint(1, 9))) for _ in range(12)]
    want = set()
    for (i, item), (d, text) in itertools.product(enumerate(items), enumerate(texts)):
        q, w = item.split(), text.split()
        size = min(4, len(q))
        for k, p in itertools.product(range(len(q) - size + 1), range(len(w))):
            counts = [sum(t.split().count(x) for t in texts) for x in q[k : k + size]]
            rare = counts.index(min(counts))
            if w[p] == q[k + rare]:
                near = [[x for x in range(p - rare + j - slack, p - rare + j + slack + 1) if 0 <= x < len(w) and w[x] == q[k + j]] for j in range(size)]
                near[rare] = [p]
                if all(near):
                    first = [x[0] for x in near]
                    want.update((d, i, x) for x in range(min(first), max(first) + 1))
    monkeypatch.setattr(phrase_index, "CANDIDATES", 50)
    monkeypatch.setattr(phrase_index, "WINDOWS", 7)
    index = phrase_index.build_index(documents(enumerate(texts)).coalesce(1))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = phrase_index.find_windows(index, table, window=4, slack=slack)
    docs = index.where("word is null and n > 0").select("segment", "first", "doc_id")
    rows = found.join(docs, ["segment", "first"]).collect()
    assert {(r["doc_id"], r["item_id"], x - r["first"]) for r in rows for x in range(r["start"], r["stop"])} == want


def test_empty_tables(spark, documents):
    none = documents([])
    items = spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.contamination(none, items).count() == 0
    assert phrase_index.contamination(documents([(1, "a")]), items).count() == 1
    assert private_data.find_private_data(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none, 4, 4).count() == 0
    assert sharding.write_shards is not None


def test_exact_duplicates_match_grouping(spark, tables, documents):
    long = "abc def " * 3000
    rows = [(1, "a b"), (2, "ab"), (3, "a  b"), (None, "a\t\tb"), (4, None), (5, ""), (6, " \n"), (7, long), (8, long + " "), (9, long + "x"), (7, long), (10, " ab")]
    for docs in (documents(rows), read_table(spark, tables, "documents")):
        groups = defaultdict(list)
        for i, t in [tuple(r) for r in docs.select("doc_id", "text").collect()]:
            groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0, i))
        want = Counter()
        for text, members in groups.items():
            keep = min(members)[3]
            want.update((m[3], keep, len(members), hashlib.sha256(text.encode()).hexdigest()) for m in members)
        got = exact_dedup.exact_duplicates(docs).collect()
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
        assert sum(r["kept"] for r in got) == len(groups)


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) > len(h) / 2)


def test_near_duplicates_match_all_pairs(spark, tables):
    docs = read_table(spark, tables, "documents")
    rows = [(r["doc_id"], plain_fingerprint(r["text"], 4)) for r in docs.collect()]
    prints = sorted({p for _, p in rows})
    label = {p: p for p in prints}

    def top(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 4:
            label[top(a)] = top(b)
    first = {}
    for i, p in rows:
        if i is not None:
            first[top(p)] = min(first.get(top(p), i), i)
    got = simhash.near_duplicate_report(spark, tables).collect()
    assert Counter(map(tuple, got)) == Counter((i, f"{p:016x}", first.get(top(p))) for i, p in rows)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_every_pair_in_reach_is_linked(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(8)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "_print long")
    links = [tuple(x & (1 << 64) - 1 for x in r) for r in simhash.near_links(table, 4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    label = {p: {p} for p in prints}
    for a, b in links:
        if label[a] is not label[b]:
            label[a] |= label[b]
            for x in label[b]:
                label[x] = label[a]
    assert all(label[a] is label[b] for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 4)


def test_one_document_of_each_group_stays(documents):
    text = "some words that make a text " * 20
    kept = simhash.one_of_each_group(documents([(3, text), (2, text), (2, text), (None, text), (5, None), (6, ""), (7, "other words " * 30)]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 7]


PASSAGE = "\n".join(f"line {n} of a passage that is long enough to count here" for n in range(6))


def test_later_copies_of_line_runs_go(documents):
    other = lambda n: f"own text {n} of this document\nmore of it {n * 7}"
    rows = [
        (2, f"{other(2)}\n{PASSAGE}\n{other(22)}"), (1, f"{PASSAGE}\n{other(1)}"), (3, f"  {PASSAGE}\nshort line"), (4, "short line\n" + other(4)),
        (5, None), (6, ""), (7, PASSAGE.replace("\n", "\n\n")), (8, "\n".join(PASSAGE.split("\n")[:2])), (None, PASSAGE), (11, "\n\n" + other(9)),
    ]
    out = {(r["doc_id"], r["lines_removed"]): r for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert len(out) == len(rows)
    assert out[1, 0]["text"] == rows[1][1] and out[11, 0]["text"] == rows[9][1]
    assert out[2, 6]["text"] == f"{other(2)}\n{other(22)}" and out[2, 6]["n_chars"] == len(out[2, 6]["text"])
    assert out[3, 6]["text"] == "short line"
    assert out[4, 0]["text"] == rows[3][1] and out[5, 0]["text"] is None and out[6, 0]["text"] == ""
    assert out[7, 11]["text"] == "" and out[None, 6]["text"] == ""
    assert out[8, 0]["text"] == rows[7][1]


def test_copied_passages_go_to_their_last_line(documents):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    passage = "\n".join([words("a", 50), words("b", 30), words("c", 39), "d", "e f"])
    rows = [(1, passage), (2, passage), (3, f"own start\n{passage}\nown end"), (4, f"{words('c', 39)}\nd\nother"), (5, f"{words('b', 30)}\nd")]
    out = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert out == {1: passage, 2: "", 3: "own start\nown end", 4: "other", 5: rows[4][1]}


def plain_line_dedup(rows, min_words):
    """Texts by id without later copies: every match with an earlier place is extended as far as it goes."""
    texts, places, want = {}, defaultdict(list), {}
    for i, text in sorted(rows):
        lines = texts[i] = [(k, x.strip(" ")) for k, x in enumerate(text.split("\n")) if x.strip(" ")]
        gone = set()
        for a, (_, line) in enumerate(lines):
            for other, b in places[line]:
                n = words = 0
                while a + n < len(lines) and b + n < len(texts[other]) and lines[a + n][1] == texts[other][b + n][1]:
                    words += len(lines[a + n][1].split(" "))
                    n += 1
                if words >= min_words:
                    gone.update(range(lines[a][0], lines[a + n - 1][0] + 1))
            places[line].append((i, a))
        want[i] = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    return want


def test_line_runs_match_brute_force(spark, tables, documents):
    docs = read_table(spark, tables, "documents").where("text is not null").dropDuplicates(["doc_id"]).where("doc_id is not null")
    rng = random.Random(3)
    lines = [" ".join(f"w{n}x{k}" for k in range(rng.choice([1, 2, 5, 12, 30, 39, 45]))) for n in range(12)]
    mixed = documents([(i, "\n".join(lines[(at + k) % 12] for at in rng.choices(range(12), k=3) for k in range(rng.randint(1, 8)))) for i in range(60)])
    for table in (docs, mixed):
        want = plain_line_dedup([(r["doc_id"], r["text"]) for r in table.collect()], line_dedup.MIN_WORDS)
        assert {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(table).collect()} == want


def test_rows_keep_their_numbers_when_the_input_is_split_anew(spark, documents, scratch, monkeypatch):
    own = {i: " ".join(f"w{i}x{k}" for k in range(30)) for i in range(4, 8)}
    rows = {i: PASSAGE for i in range(4)} | own
    documents(rows.items()).write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/documents.parquet")
    docs = read_table(spark, scratch, "documents")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    splits = lambda n: spark.conf.set("spark.sql.files.minPartitionNum", n)

    def split_anew(job):
        splits(1000)
        out = job(docs)
        splits(1)
        return {r["doc_id"]: r["text"] for r in out.collect()}

    def stored(df, name, store=warc.stored):
        out = store(df, name)
        splits(1)
        return out

    try:
        assert split_anew(line_dedup.without_repeated_lines) == rows | {1: "", 2: "", 3: ""}
        assert split_anew(simhash.one_of_each_group) == own | {0: PASSAGE}
        assert split_anew(lambda d: phrase_index.uncontaminated(d, items)) == own
        splits(1000)
        monkeypatch.setattr(warc, "stored", stored)
        index = warc.write_archives(docs.selectExpr("doc_id page_id", "'u' url", "text html"), f"{scratch}/archives")
        assert Counter(r["record_type"] for r in warc.read_records(index).collect()) == {"response": 5, "revisit": 3}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_shards_keep_the_limit_and_all_rows(spark, documents, tmp_path):
    rows = [(1, "x" * 10)] * 300 + [(i, "y" * (i % 50)) for i in range(500)] + [(None, "z" * 20)] * 100 + [(1000, "w" * 3000), (1001, None)]
    docs = documents(rows)
    shards = sharding.write_shards(docs, str(tmp_path / "out"), max_bytes=1000).collect()
    assert all(r["shard_bytes"] <= 1000 or r["shard_rows"] == 1 for r in shards)
    assert all(len(r["shard"]) == r["depth"] for r in shards)
    names = [r["shard"] for r in shards]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert Counter((r["doc_id"], r["text"]) for r in back.collect()) == Counter(rows)
    assert len(os.listdir(tmp_path / "out")) >= len(shards)


def test_columns_named_like_an_operators_own_come_back(spark, tmp_path):
    names = ["_row", "_left", "left", "rest", "gaps", "shard", "group", "doc", "new", "first", "component", "contaminated", "_quality_score"]
    own = {n: f"{n} of the table" for n in names}
    texts = [PASSAGE, PASSAGE + "\nan end of its own", "other words of this text alone"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumns({k: F.lit(v) for k, v in own.items()})
    benchmark = spark.createDataFrame([(1, "words of this text alone")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    sharding.write_shards(docs, str(tmp_path / "out"), max_bytes=100)
    for out in (
        line_dedup.without_repeated_lines(docs),
        simhash.one_of_each_group(docs),
        phrase_index.uncontaminated(docs, benchmark),
        quality.good_documents(docs, labels, threshold=0),
        spark.read.parquet(str(tmp_path / "out")),
    ):
        assert {*docs.columns} <= {*out.columns}
        rows = [r.asDict() for r in out.select(*names).collect()]
        assert len(rows) > 1 and all(r == own for r in rows)


@pytest.mark.parametrize("kind", ["string", "int"])
def test_other_id_types_and_columns(spark, kind):
    docs = spark.createDataFrame([("1", "a b c d e"), ("2", "a b c d e")], "doc_id string, text string").selectExpr(f"cast(doc_id as {kind}) doc_id", "text", "'x' score", "1 n", "2 first")
    assert private_data.find_private_data(docs).count() == 2
    assert exact_dedup.exact_duplicates(docs).where("kept").count() == 1
    assert simhash.one_of_each_group(docs).columns == docs.columns
    assert line_dedup.without_repeated_lines(docs).count() == 2
