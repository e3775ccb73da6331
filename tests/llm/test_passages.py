import random

import pytest

from rotolink.llm.repeated_passages import without_repeated_passages


def brute_force(rows, window):
    """{id: kept words}; ``rows`` are (id, text) with unique ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            run = tuple(words[start:start + window])
            if run in seen:
                gone[start:start + window] = [True] * window
            seen.add(run)
        out[doc_id] = b" ".join(word for word, is_gone in zip(words, gone) if not is_gone).decode()
    return out


def random_texts(seed, n=60):
    """Made-up texts of few different words, so that short runs repeat often, with copied passages."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [rng.choice("abcdefgh") + rng.choice(["", "é", "　x"]) for _ in range(rng.randrange(60))]
        if texts and rng.random() < 0.6:
            other = rng.choice(texts).split(" ")
            start = rng.randrange(len(other))
            words[rng.randrange(len(words) + 1):0] = other[start:start + rng.randrange(40)]
        texts.append(rng.choice([" ", " ", "\n", "\t "]).join(words) if rng.random() < 0.2 else " ".join(words))
    return texts


@pytest.mark.parametrize("window", [2, 6, 20])
def test_like_brute_force(spark, window):
    rows = [(i * 7 - 100, text) for i, text in enumerate(random_texts(window))] + [(None, "a b c d e f g h " * 4), (5000, None), (5001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {row.doc_id: row for row in without_repeated_passages(docs, window).collect()}
    want = brute_force(rows, window)
    assert {doc_id: row.kept for doc_id, row in got.items()} == want
    assert all(row.n_words - row.n_removed == len(row.kept.encode().split()) for row in got.values())


def test_repeated_rows_are_one_document(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, passage, 0), (1, passage, 0), (2, f"so {passage} it", 0)], "doc_id int, text string, places int")
    rows = sorted((row.doc_id, row.kept) for row in without_repeated_passages(docs).collect())
    assert rows == [(1, passage), (1, passage), (2, "so it")]


def test_two_texts_under_one_id(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, passage), (1, f"x {passage}")], "doc_id long, text string")
    assert sorted(row.n_removed for row in without_repeated_passages(docs).collect()) == [0, 25]


def test_a_passage_found_everywhere_and_a_long_text(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(i, f"{passage} own{i}") for i in range(500)] + [(1000, " ".join(f"{i}x" for i in range(300_000)) + " " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {row.doc_id: row.n_removed for row in without_repeated_passages(docs).collect()}
    assert got == {i: 30 if i else 0 for i, _ in rows}


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
