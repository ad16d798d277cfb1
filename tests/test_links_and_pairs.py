"""Page ranks against a linear solver, item pairs against a double loop, and what the agreement of clusterings means."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from skein.operators.pairs import together


@pytest.mark.parametrize("block", [1, 3, 200])
def test_pairs_match_a_double_loop(spark, block):
    r = random.Random(8)
    sets = [r.choices("abcdeFGé", k=r.randrange(7)) for _ in range(80)] + [[f"t{i}" for i in range(40)], ["a", None, "b"], None]
    got = {(p.a, p.b): (p.n_both, p.n_a, p.n_b) for p in together(spark.createDataFrame([(s,) for s in sets], "tags array<string>"), "tags", block).collect()}
    kept = [sorted({t for t in s or [] if t is not None}) for s in sets]
    single = Counter(t for s in kept for t in s)
    pairs = Counter(p for s in kept for p in itertools.combinations(s, 2))
    assert got == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}


def test_post_with_thousands_of_tags_is_dealt_to_many_rows(spark):
    from skein.operators.pairs import counted_blocks

    sets = spark.createDataFrame([([f"#t{i:04d}" for i in range(5000)],)], "tags array<string>")
    blocks = counted_blocks(sets, "tags")
    assert blocks.count() == 25 * 26 // 2
    assert blocks.selectExpr("max(size(low) * size(high))").first()[0] <= 200 * 200
