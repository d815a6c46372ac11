"""Distances between sources against the plain sums over all terms."""

import random
import re
from collections import Counter, defaultdict

from cohortlens.llm.divergence import source_divergence


def brute_force(rows, least_docs, top_terms):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(words)
        docs[lang].update(set(words))
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}
        p = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        gap = lambda a, b: (a - b) ** 2 // b
        for s in names:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(gap(p[s][t], whole[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < top_terms]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = [a + b for a in ("a", "B", "é", "ß") for b in ("", "x", "Yz", "ü", "'s", "7q")]
    rows = []
    for i in range(200):
        lang, source = rng.choice(["en", "fr", None]), rng.choice(["web", "Web", "books", None, "ß", "news"])
        rows.append((i, " ".join(rng.choices(words, weights=range(1, 25), k=rng.randrange(0, 40))), lang, source))
    rows += [(200, None, "en", "silent"), (201, "", "en", "silent"), (202, "word", "xx", "one"), (203, "Word", "xx", "two"), (204, None, "yy", "only"),
             (205, "long " * 5000, "fr", "web"), (5, rows[5][1], rows[5][2], rows[5][3])]
    return rows


def test_equals_plain_sums(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, name string, terms int")
    for least, top in ((3, 200), (2, 4)):
        got = sorted((r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in source_divergence(docs, least, top).collect())
        assert got == brute_force(rows, least, top)
    assert source_divergence(docs.limit(0)).collect() == []
