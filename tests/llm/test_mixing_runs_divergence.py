"""Source mixing, periodic runs and source divergence against brute-force versions on small rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from skein.llm import mixing, periodic_runs, source_divergence
from skein.session import read_table

SPACE = re.compile("[ \t-\r]+")
COLUMNS = "doc_id long, text string, lang string, source string"


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def made_up_docs(seed=1, n=400):
    """Rows with a hot source, null and empty values, repeated ids and rows, and one long text."""
    r = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(40)] + ["Été", "naïve", "a-b", "x1y"]
    text = lambda k: r.choice([" ", "  ", "\n"]).join(r.choices(vocabulary, weights=[1 / (k + 1) for k in range(44)], k=k))
    rows = [(i, text(r.randrange(30)), r.choice(["en", "en", "fr", None]), r.choice(["a", "a", "a", "b", "c", "", None, "é"])) for i in range(n)]
    rows += [(7, None, "en", "a"), (8, "", "en", "b"), (None, "one two", "en", "a"), (None, "one two", "en", "a"), (n, text(3000), "en", "c")]
    return rows + rows[:5] + [(n + 1, None, "de", "only"), (n + 2, "rare", "de", "other")]


def plain_targets(sizes, most=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("bits", [16, 1])
def test_mix_meets_every_target(spark, monkeypatch, bits):
    monkeypatch.setattr(mixing, "RANGE_BITS", bits)
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, COLUMNS)
    got = mixing.mixture(docs).collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in got) == Counter((i, s, len(words(t))) for i, t, _, s in rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    want = plain_targets(sizes)
    assert any(want[s] == 3 * sizes[s] > 0 for s in sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source])
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)
    # No document is taken twice more often than another of its source.
    for s in sizes:
        shares = [r.taken / r["size"] for r in got if r.source == s and r["size"]]
        assert max(shares, default=0) - min(shares, default=0) <= 1
    again = mixing.mixture(docs.repartition(7)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    assert Counter(map(tuple, mixing.mixture(docs, seed=1).collect())) != Counter(map(tuple, got))


def test_mixed_documents_hold_the_words_taken(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in made_up_docs()], f"{COLUMNS}, size string, round int")
    mix = mixing.mixed_documents(docs).collect()
    plan = mixing.mixture(docs).collect()
    taken = lambda rows, n: {k: v for k, v in sum((Counter({(r.doc_id, r.source): n(r)}) for r in rows), Counter()).items() if v}
    assert taken(mix, lambda r: len(words(r.text))) == taken(plan, lambda r: r.taken)
    texts = {(i, s): t for i, t, _, s in made_up_docs()}
    assert mix[0].asDict().keys() == {"doc_id", "text", "lang", "source", "size", "round"}
    assert all(r["size"] == "x" and (texts[r.doc_id, r.source] or "").startswith(r.text) or r.doc_id in (7, 8, None) for r in mix)


def test_many_sources_are_mixed_without_a_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_docs(), COLUMNS)
    want = Counter(map(tuple, mixing.mixture(docs).collect()))
    monkeypatch.setattr("skein.llm.common.BROADCAST_ROWS", 0)
    assert Counter(map(tuple, mixing.mixture(docs).collect())) == want


def test_mix_of_nothing(spark):
    assert mixing.mixture(spark.createDataFrame([], COLUMNS)).collect() == []
    rows = mixing.mixture(spark.createDataFrame([(1, None, None, None), (2, " ", "en", "a")], COLUMNS)).collect()
    assert sorted((r.doc_id, r["size"], r.target, r.taken) for r in rows) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]


def plain_runs(w, times=4, least=6):
    found = []
    for start in range(len(w)):
        for period in range(1, len(w) // times + 1):
            stop = start + period
            while stop < len(w) and w[stop] == w[stop - period]:
                stop += 1
            if stop - start < max(least, times * period) or (start and stop > start + period and w[start - 1] == w[start - 1 + period]):
                continue
            if not any(all(w[i] == w[i - p] for i in range(start + p, stop)) for p in range(1, period)):
                found.append((start, stop - start, period))
    return found


def test_runs_match_brute_force():
    r = random.Random(3)
    for _ in range(3000):
        w = []
        while len(w) < r.randrange(1, 90):
            w += r.choices("ab" if r.random() < 0.6 else "abcdef", k=r.randrange(1, 9)) * r.choice([1, 1, 2, 4, 5, 9])
        runs = periodic_runs.find_runs(w)
        assert runs == plain_runs(w), w
        kept = [x for i, x in enumerate(w) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert periodic_runs.without_repeats(w, runs) == kept


def test_long_repetitive_texts_take_little_time():
    for period in (1, 2, 7, 1000, 49_999):
        w = [str(i % period) for i in range(200_000)]
        assert periodic_runs.find_runs(w) == [(0, 200_000, period)]
    assert periodic_runs.find_runs([str(i) for i in range(200_000)]) == []


def test_collapsed_texts_keep_rows_and_columns(spark):
    rows = [(1, "go go go go go go\tnow", "x", 5), (1, None, "y", None), (None, "", None, 1), (2, " a  b ", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n int")
    got = sorted(map(tuple, periodic_runs.collapse_runs(docs).select("doc_id", "text", "n", "runs").collect()), key=str)
    assert got == sorted([(1, "go now", 5, [(0, 6, 1)]), (1, None, None, []), (None, "", 1, []), (2, "a b", 2, [])], key=str)
    assert periodic_runs.run_report(docs.limit(0)).collect() == []
    report = {r.doc_id: r for r in periodic_runs.run_report(docs.where("n > 1")).collect()}
    assert tuple(report[1])[1:6] == (1, 0, 6, 1, 6000) and tuple(report[2])[1:6] == (0, None, None, None, None)


def plain_divergence(rows, min_texts, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    for lang in texts:
        kept = sorted(t for t, n in texts[lang].items() if n >= min_texts)
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        usual, p = share(sum(groups.values(), Counter())), {s: share(c) for s, c in groups.items()}
        for s, c in groups.items():
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(usual[t] - p[s][t], t.encode()) for t in kept if c[t] and p[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(items, 1))


@pytest.mark.parametrize("min_texts,top,nodes", [(30, 50, 200_000), (1, 3, 20), (10**6, 50, 200_000)])
def test_divergence_matches_brute_force(spark, monkeypatch, min_texts, top, nodes):
    monkeypatch.setattr(source_divergence, "NODES", nodes)
    monkeypatch.setattr(source_divergence, "HELD", nodes)
    rows = made_up_docs()
    got = source_divergence.divergence(spark.createDataFrame(rows, COLUMNS), min_texts, top).collect()
    assert Counter(map(tuple, got)) == Counter(plain_divergence(rows, min_texts, top))


def test_reports_cover_the_odd_tables(spark, tables):
    docs = [(r.doc_id, r.text, r.lang, r.source) for r in read_table(spark, tables, "documents").collect()]
    got = source_divergence.divergence_report(spark, tables).collect()
    assert Counter(map(tuple, got)) == Counter(plain_divergence(docs, 30, 50))
    mix = mixing.mixing_report(spark, tables).collect()
    assert Counter((r.doc_id, r["size"]) for r in mix) == Counter((i, len(words(t))) for i, t, _, _ in docs)
    assert source_divergence.divergence(spark.createDataFrame([], COLUMNS)).collect() == []
