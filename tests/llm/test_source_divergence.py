"""Divergence of sources against plain counting."""

import re
from collections import Counter, defaultdict

import pyarrow as pa

from quiltline.llm import source_divergence

SCHEMA = "text string, lang string, source string, term string"


def plain_audit(rows, least):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for (lang, source), own in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        shares = {}
        for name in [s for g, s in groups if g == lang] + [None]:
            count = sum((c for (g, s), c in groups.items() if g == lang and name in (s, None)), Counter())
            total = sum(count[t] for t in kept)
            shares[name] = {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        apart = {s: sum(abs(shares[source][t] - shares[s][t]) for t in kept) for s in shares if s not in (source, None)}
        more = {t: shares[source][t] - shares[None][t] for t in kept if own[t] and shares[source][t] > shares[None][t]}
        for part, values in (("pair", apart), ("term", more)):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
            found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)
                      if part == "pair" or rank <= 50}
    return found


def test_audit_equals_plain_counting(spark):
    words = ["tree", "Treetop", "treetops", "ÉTÉ", "été", "猫が好き", "it", "a", "x" * 70, "x" * 69 + "y", "end",
             *(f"{a}{b}ing" for a in "bcdfgklm" for b in ("ar", "or", "unt", "ushel"))]
    rows = []
    for n in range(400):
        chosen = [words[(n * k * k + k) % len(words)] for k in range(n % 23)]
        rows.append(((" ", "-7", "\x7f")[n % 3].join(chosen), ("en", "de", None)[n % 7 % 3], f"s{n * n % 5}", "x"))
    rows += [(None, "en", None, None), ("", "fi", "only"), ("7", "fi", "other"), rows[5], rows[5], ("tree " * 50_000, "en", "s1", "")]
    rows = [r if len(r) == 4 else (*r, None) for r in rows]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in source_divergence.compare_sources(table, documents=12).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 12)
    assert source_divergence.compare_sources(table.limit(0)).count() == 0


def test_terms_end_with_their_text():
    words = source_divergence.Words(pa.array(["xx", "ab", "", "Cd-e", "", "f "])[1:])
    number, terms = words.numbered(8)
    assert [(t, terms[n]) for t, n in zip(words.texts.tolist(), number)] == [(0, b"ab"), (2, b"cd"), (2, b"e"), (4, b"f")]
    assert source_divergence.Words(pa.array(["", ""])).numbered(4)[1] == []
