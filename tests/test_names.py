"""Name cleaning against a straightforward Python version of the same rules."""

import codecs
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotolink.functions.folding import EXPANSIONS, SINGLE_LETTERS
from rotolink.functions.names import clean_name_token, stat_name_parts

RUN = re.compile(r"(?:\\x[0-9A-Fa-f]{2})+")


def brute_clean(token):
    if token is None:
        return None

    def decode(m):
        raw = bytes(int(h, 16) for h in re.findall(r"\\x([0-9A-Fa-f]{2})", m.group(0)))
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return m.group(0)

    text = RUN.sub(decode, token).replace("\\'", "'")
    for src, dst in EXPANSIONS.items():
        text = text.replace(src, dst)
    return "".join(SINGLE_LETTERS.get(c, c) for c in text)


CASES = [
    "Jos\\xc3\\xa9", "Pe\\xc3\\xb1a", "O\\'Neil", "Bad\\xc3\\x28", "\\xff\\xfe", "Müller", "Strauß",
    "", "a%2B+b", "\\x41\\x42", "back\\slash", "\\xe2\\x82\\xac", "\\xed\\xa0\\x80", "Łukasz", "Øre",
]


def test_clean_cases(spark):
    df = spark.createDataFrame([(c,) for c in CASES] + [(None,)], "t STRING")
    got = [r[0] for r in df.select(clean_name_token(F.col("t"))).collect()]
    assert got == [brute_clean(c) for c in CASES] + [None]


def test_folding_table_is_rule_based():
    assert SINGLE_LETTERS["é"] == "e" and SINGLE_LETTERS["Ñ"] == "N" and SINGLE_LETTERS["ö"] == "o"
    for ch, plain in SINGLE_LETTERS.items():
        assert plain.isascii() and len(plain) == 1
        assert unicodedata.category(ch).startswith("L")


pieces = st.lists(
    st.one_of(
        st.sampled_from(["\\xc3\\xa9", "\\xc3", "\\x28", "\\'", "\\", " ", "é", "ß", "Ñ", "x"]),
        st.text(alphabet="abcXYZ%+,'", max_size=3),
    ),
    max_size=8,
).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=10))
def test_clean_matches_brute_force(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "t STRING")
    parts = stat_name_parts(F.col("t"))
    rows = df.select("t", parts["first_name"], parts["last_name"], parts["match_name"]).collect()
    for t, first, last, match in rows:
        toks = t.split(" ")
        want_first = brute_clean(toks[0])
        want_last = brute_clean(toks[1]) if len(toks) > 1 else None
        assert (first, last) == (want_first, want_last)
        assert match == (None if want_last is None else f"{want_last}, {want_first}")


def test_accents_written_as_marks_are_folded(spark):
    tokens = [r"Jose\xcc\x81", "\u01fc\u01e3\u1e9b\u01fe", "a\u0308\u0301b"]
    rows = spark.createDataFrame(list(enumerate(tokens)), "i int, t string").select("i", clean_name_token(F.col("t")).alias("c"))
    assert [r.c for r in rows.orderBy("i").collect()] == ["Jose", "AEaesO", "ab"]
