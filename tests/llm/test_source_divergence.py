import random
import re
from collections import Counter, defaultdict

from rotolink.llm.source_divergence import Band, divergences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, top, min_documents):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [word.translate(LOWER) for word in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()
    for lang, source in uses:
        kept = [term for term, n in documents[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 1_000_000_000 * (counts[term] + 2) // total for term in kept}

        def ranked(part, values):
            first = sorted(values, key=lambda one: (-one[1], one[0].encode()))
            out.update((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(first) if part == "pair" or i < top)

        everywhere = shares(sum((uses[key] for key in uses if key[0] == lang), Counter()))
        own = shares(uses[lang, source])
        others = {other: shares(uses[lang, other]) for language, other in uses if language == lang and other != source}
        ranked("pair", [(other, sum((own[t] - q[t]) ** 2 // (own[t] + q[t]) for t in kept)) for other, q in others.items()])
        ranked("term", [(t, (own[t] - everywhere[t]) ** 2 // (own[t] + everywhere[t])) for t in kept
                        if uses[lang, source][t] and own[t] > everywhere[t]])
    return out


def test_like_brute_force(spark):
    """Made-up documents with missing values, repeated rows, ties and a source without words."""
    rng = random.Random(3)
    vocabulary = [a + b for a in "abcdeÀß" for b in "xyzXé本"]
    rows = [(" 1-".join(rng.choices(vocabulary[:rng.randrange(2, 42)], k=rng.randrange(40))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "s3", None])) for _ in range(300)]
    rows += rows[:20] + [(None, "en", "silent"), ("", "fr", "s1"), ("12 34", "fr", "s2")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "text string, lang string, source string, term int").repartition(5)
    for top, least in ((3, 4), (10, 10)):
        assert set(map(tuple, divergences(docs, top, least).collect())) == brute_force(rows, top, least)


def test_band_keeps_what_fewer_than_k_dominate():
    rng = random.Random(1)
    rows = sorted({(-rng.randrange(6), rng.randrange(30), "prefix-of-8" + rng.choice("abcdefghij") * rng.randrange(1, 4)) for _ in range(400)})
    for k in (1, 3):
        band = Band(k)
        kept = [start + i for start in range(0, len(rows), 50)
                for i in band.add([row[1] for row in rows[start:start + 50]], [row[2] for row in rows[start:start + 50]])]
        assert kept == [i for i, (n, lang_n, term) in enumerate(rows)
                        if sum(a <= n and b <= lang_n and c < term for a, b, c in rows) < k]


def test_empty_table(spark):
    assert divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
