"""Fragments for writing reference SQL (DuckDB dialect) of the jobs.

The jobs themselves run on Spark; these fragments compose plain SQL that
states, independently, what several of them return.  Tests run that SQL with
DuckDB over the same Parquet tables and compare.  The fragments mirror the
feed rules: split at every separator keeping empty fields, tokens split at
the space character with empty pieces dropped, tags are tokens starting
with '#'.
"""

from __future__ import annotations

TAB = "chr(9)"
UTC_Z = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z'"
UTC_NAIVE = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}'"


def field(value: str, sep: str, i: int) -> str:
    """Field i (0-based) of ``value`` split at ``sep``; NULL when absent."""
    return f"string_split({value}, {sep})[{i + 1}]"


def n_fields(value: str, sep: str) -> str:
    return f"len(string_split({value}, {sep}))"


def tokens(text: str) -> str:
    return f"list_filter(string_split(coalesce({text}, ''), ' '), lambda t: t <> '')"


def tags(text: str) -> str:
    return f"list_filter(string_split(coalesce({text}, ''), ' '), lambda t: starts_with(t, '#'))"


def has_non_space(s: str) -> str:
    return f"coalesce(len({tokens(s)}) > 0, false)"


def first_token(s: str) -> str:
    return f"{tokens(s)}[1]"


def utc_z(s: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({s}, {UTC_Z}) "
        f"THEN timezone('UTC', try_strptime({s}, '%Y-%m-%dT%H:%M:%SZ')) END"
    )


def utc_naive(s: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({s}, {UTC_NAIVE}) "
        f"THEN timezone('UTC', try_strptime({s}, '%Y-%m-%dT%H:%M:%S')) END"
    )


def corpus_words(text: str) -> str:
    t = f"rtrim(coalesce({text}, ''), ' ')"
    return f"CASE WHEN {t} = '' THEN []::VARCHAR[] ELSE string_split({t}, ' ') END"


def tweet_records(where: str = "TRUE") -> str:
    """Well-formed tweet lines as a sub-query."""
    v = "value"
    return f"""(SELECT line_id, collection, arrived_at, value,
        {field(v, TAB, 0)} AS key, {field(v, TAB, 1)} AS text,
        {utc_z(field(v, TAB, 2))} AS created_at, {field(v, TAB, 3)} AS lang,
        {n_fields(v, TAB)}::INTEGER AS n_fields
      FROM tweet_lines
      WHERE value IS NOT NULL AND length(value) > 0 AND strpos(value, {TAB}) > 0 AND ({where}))"""


def page_records(where: str = "TRUE") -> str:
    v = "value"
    return f"""(SELECT line_id, collection, arrived_at,
        {field(v, TAB, 1)} AS url, {field(v, TAB, 2)} AS host,
        CASE WHEN regexp_full_match({field(v, TAB, 3)}, '[0-9]+') THEN TRY_CAST({field(v, TAB, 3)} AS INTEGER) END AS status,
        {utc_z(field(v, TAB, 5))} AS fetched_at, {field(v, TAB, 6)} AS title, {field(v, TAB, 7)} AS text,
        {n_fields(v, TAB)}::INTEGER AS n_fields
      FROM page_lines
      WHERE value IS NOT NULL AND length(value) > 0 AND {n_fields(v, TAB)} >= 8 AND ({where}))"""


def post_records() -> str:
    v = "value"
    return f"""(SELECT line_id, batch, arrived_at,
        {field(v, "','", 0)} AS post_id, {field(v, "','", 1)} AS text,
        {utc_naive(field(v, "','", 2))} AS posted_at, {first_token(field(v, "','", 3))} AS "user",
        {n_fields(v, "','")}::INTEGER AS n_fields, {tags(field(v, "','", 1))} AS tags
      FROM post_lines
      WHERE value IS NOT NULL AND length(value) > 0 AND {n_fields(v, "','")} >= 4
        AND {has_non_space(field(v, "','", 3))})"""


# MurmurHash3 x86 32-bit (seed 42) over UTF-8 bytes, as HashingTF buckets terms.
_M32 = "4294967296"
_C1 = "3432918353"  # 0xcc9e2d51
_C2 = "461845907"  # 0x1b873593
_N1 = "3864292196"  # 0xe6546b64
_F1 = "2246822507"  # 0x85ebca6b
_F2 = "3266489909"  # 0xc2b2ae35


def _let(expr: str, name: str, body: str) -> str:
    """Bind ``expr`` to ``name`` inside ``body`` (a one-element list transform)."""
    return f"list_transform([{expr}], lambda {name}: {body})[1]"


def _mul(a: str, c: str) -> str:
    return f"((({a}) * {c}::UBIGINT) % {_M32}::UBIGINT)"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295::UBIGINT)"


def _scramble(k: str) -> str:
    return _let(_mul(k, _C1), "k1", _mul(_rotl("k1", 15), _C2))


def murmur3_bucket(token: str, num_features: int = 1 << 20) -> str:
    """Bucket of ``token``: MurmurHash3 x86 32-bit, seed 42, non-negative modulo num_features."""
    hexdigits = "'0123456789ABCDEF'"
    byte = (
        f"((instr({hexdigits}, substr(hx, 2 * (p) + 1, 1)) - 1) * 16 "
        f"+ (instr({hexdigits}, substr(hx, 2 * (p) + 2, 1)) - 1))::UBIGINT"
    )

    def b(p: str) -> str:
        return byte.replace("(p)", f"({p})")

    block = f"({b('4*j')} + {b('4*j+1')} * 256 + {b('4*j+2')} * 65536 + {b('4*j+3')} * 16777216)"
    body_round = _let(f"xor(h, {_scramble('k')})", "h2", f"(({_rotl('h2', 13)}) * 5 + {_N1}) % {_M32}::UBIGINT")
    blocks = (
        f"list_reduce(list_transform(range(0, n // 4), lambda j: {block}), "
        f"lambda h, k: {body_round}, 42::UBIGINT)"
    )
    tail = (
        f"(CASE WHEN n % 4 >= 1 THEN {b('4*(n//4)')} ELSE 0 END"
        f" + CASE WHEN n % 4 >= 2 THEN {b('4*(n//4)+1')} * 256 ELSE 0 END"
        f" + CASE WHEN n % 4 >= 3 THEN {b('4*(n//4)+2')} * 65536 ELSE 0 END)::UBIGINT"
    )
    with_tail = f"CASE WHEN n % 4 = 0 THEN hb ELSE xor(hb, {_scramble('tk')}) END"
    fmix = _let(
        "xor(hl, hl >> 16)", "a",
        _let(_mul("a", _F1), "b2",
             _let("xor(b2, b2 >> 13)", "c",
                  _let(_mul("c", _F2), "d", "xor(d, d >> 16)"))),
    )
    final = _let(f"xor({with_tail}, n::UBIGINT)", "hl", fmix)
    expr = _let(f"hex({token})", "hx",
                _let("length(hx) // 2", "n",
                     _let(blocks, "hb", _let(tail, "tk", final))))
    return f"(({expr}) % {num_features})::INTEGER"
