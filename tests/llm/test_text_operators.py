"""Operators on single texts against the libraries and plain versions of the same rules."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from rotolink.llm import bpe, license_scan, quality, simhash_dedup, token_counts, toxicity

# Made up for the tests: odd spaces, scripts, control strings and long unbroken runs.
ODD = [None, "", " ", "  a  b ", "one\n\ntwo\none\n", "x\x00y\t z", "日本語" * 3000, "a" * 9000, " " * 9000 + "x", "'s" * 4000,
       "▁x ▁", "<|endoftext|> a<|endoftext|>", "Café É " * 700, "the MIT License, gnu General Public license and CC BY",
       "a b c d e f a b c d e g a b c d e", "word " * 12]


def frame(spark, texts, **columns):
    rows = [(i, text, *columns.values()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} int" for c in columns)]))


def test_token_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = frame(spark, ODD).select("doc_id", token_counts.token_count("text", path).alias("n")).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.n for r in got} == {i: len(model.encode(text or "")) for i, text in enumerate(ODD)}


def test_ids_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for row in bpe.round_trips(frame(spark, ODD), path).collect():
        text = ODD[row.doc_id] or ""
        assert list(row.ids) == whole.encode(text, add_special_tokens=False).ids
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_joins_of_small_leaves():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_file = file.read()
    whole, texts = Tokenizer.from_str(tokenizer_file), [text for text in ODD if text]
    want = [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
    for leaf_chars in (5, 33, 700):
        assert bpe.TreeEncoder(tokenizer_file, leaf_chars).encode(texts) == want


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark):
    good = ["the cat sat on the mat and looked at the dog all day long"] * 5
    bad = ["zx## qv## kk## pp## zx## ww## jj## hh## gg## ff## dd## ss##"]
    texts = ODD + good + bad * 5
    trusted = spark.createDataFrame([(len(ODD) + i,) for i in range(5)], "doc_id long")
    docs = frame(spark, texts, kept=1)
    rows = {r.doc_id: r for r in quality.judged(docs, trusted, ["doc_id"]).select("row.doc_id", "verdict.*").collect()}
    for i, text in enumerate(texts):
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines,
                rows[i].n_repeat_words) == plain_counts(text or "")
    assert all(rows[len(ODD) + i].kept for i in range(5)) and not rows[len(texts) - 1].kept
    assert not rows[len(texts) - 1].base_failed
    assert quality.judged(docs, trusted, ["doc_id"]).where("NOT verdict.kept").count() > 0
    assert quality.judged(docs.limit(0), trusted, ["doc_id"]).count() == 0


def test_clean_texts_are_kept_at_any_size(spark):
    """The texts are made up for the test."""
    rng = np.random.default_rng(11)
    plain = [f"word{i}" for i in range(40)]
    clean = [" ".join(rng.choice(plain, 60)) for _ in range(2000)]
    junk = " ".join(f"zq{i}" for i in range(30))
    for n_docs, n_trusted in ((60, 10), (60, 50), (2000, 10), (2000, 1000)):
        docs = frame(spark, clean[:n_docs] + [junk] * (n_docs // 10))
        rows = quality.judged(docs, spark.range(n_trusted).toDF("doc_id"), ["doc_id"]).select("row.doc_id", "verdict.*").collect()
        assert all(r.kept for r in rows if r.doc_id < n_docs), (n_docs, n_trusted)
        assert not any(r.kept for r in rows if r.doc_id >= n_docs), (n_docs, n_trusted)


def test_every_good_label_is_trusted(spark):
    labels = spark.range(10_500).selectExpr("id AS doc_id", "CAST(id >= 100 AS INT) AS quality", "CAST(id < 200 AS INT) AS toxic")
    assert quality.trusted_documents(labels.unionByName(labels)).count() == 10_300


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ODD:
        assert simhash_dedup.text_fingerprint(text) % (1 << 64) == plain_fingerprint(text or "")


def test_fingerprint_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2 ** 63, 2 ** 63, 40)
    flips = [sum(1 << int(b) for b in set(rng.integers(0, 63, i % 4).tolist())) for i in range(600)]
    prints = {int(base[i % 40]) ^ flip for i, flip in enumerate(flips)}
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()

    def groups(pairs):
        group = {p: {p} for p in prints}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for one in group[b]:
                    group[one] = group[a]
        return {frozenset(g) for g in group.values()}

    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    assert groups(links) == groups(near) and len(links) <= 8 * len(prints)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    texts = [long, long + " end", "something else entirely and more of it", None, "", long]
    docs = frame(spark, texts, component_id=7)
    kept = simhash_dedup.one_of_each_group(docs.unionByName(docs.where("doc_id = 2")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_licences(spark):
    notice = next(iter(license_scan.NOTICES)).replace("free of charge", "free of any charge")
    rows = {r.doc_id: r for r in license_scan.scanned(frame(spark, [*ODD, notice], score=1)).collect()}
    named = rows[ODD.index("the MIT License, gnu General Public license and CC BY")]
    assert (named.n_words, named.n_base, named.first_word, named.last_word, named.base_labels) == (10, 3, 1, 8, "cc-by,gpl,mit")
    assert rows[len(ODD)].n_base == 0 and rows[len(ODD)].labels == "mit" and 0.6 <= rows[len(ODD)].score < 1
    assert rows[0].n_words == 0 and rows[0].labels == "" and len(rows) == len(ODD) + 1


def test_toxicity_finds_altered_insults():
    """The insults and texts are made up for the test."""
    rng = np.random.default_rng(5)
    plain = ["table", "garden", "window", "morning", "letter", "river", "summer", "music", "paper", "bread"]
    texts = [" ".join(rng.choice(plain, 12)) for _ in range(200)]
    toxic = [int(i % 4 == 0) for i in range(200)]
    texts = [text + (" blorfnak" if i % 8 else " gruzzwit") if label else text for i, (text, label) in enumerate(zip(texts, toxic))]
    weights, slope, offset = toxicity.fit(texts, toxic)

    def score(text):
        return 1 / (1 + np.exp(-(slope * toxicity.worst_margin(text, weights) + offset)))

    for text in ("you BLORFNAK", "a bl-orf.nak here", "b l o r f n a k", "blorfxnak", "gruzzwits"):
        assert score(text) >= 0.3, text
    for text in ("", "a window by the river", "日本語"):
        assert score(text) < 0.3, text
    assert toxicity.fit(texts[:1], [1]) is None


@pytest.mark.parametrize("plain, insult, gap", [
    ("стол сад окно утро письмо река лето музыка бумага хлеб", "блорфняк", " "),
    ("τραπέζι κήπος παράθυρο πρωί γράμμα ποτάμι καλοκαίρι μουσική χαρτί ψωμί", "μπλορφνακ", " "),
    ("طاولة حديقة نافذة صباح رسالة نهر صيف موسيقى ورق خبز", "بلورفناك", " "),
    ("桌子 花园 窗户 早晨 信件 河流 夏天 音乐 纸张 面包", "龘靐", ""),
    ("table garden window the sea and a red bus is on my way", "zuq", " "),
])
def test_toxicity_learns_any_script_and_short_words(spark, plain, insult, gap):
    """The insults and texts are made up for the test."""
    rng = np.random.default_rng(5)
    toxic = [int(i % 4 == 0) for i in range(200)]
    texts = []
    for label in toxic:
        words = rng.choice(plain.split(), 12).tolist()
        texts.append(gap.join(words[:6] + [insult] * label + words[6:]))
    model = toxicity.fit(texts[:100], toxic[:100])
    rows = frame(spark, texts[100:]).select("doc_id", toxicity.toxicity("text", model).alias("score")).collect()
    assert [int(r.score >= toxicity.REJECTED_FROM) for r in sorted(rows)] == toxic[100:]


def test_letters_with_strokes_and_without_dots():
    assert toxicity.letters("Łódź ışık").tolist() == toxicity.letters("lodz isik").tolist()


def test_notices_have_to_stand_in_order(spark):
    """Made-up texts around a real notice: with small edits it counts, its word pairs in reverse order do not."""
    from rotolink.llm.license_scan import NOTICES, scanned

    notice = next(text for text, label in NOTICES.items() if label == "bsd").split()
    pairs = list(zip(notice, notice[1:]))
    texts = {
        1: " ".join(["x"] * 7 + notice), 2: " ".join(notice[:9] + ["really", "really"] + notice[9:14] + notice[15:]),
        3: " ".join(f"{a} {b}" for a, b in reversed(pairs)), 4: " filler words of all kinds between them ".join(f"{a} {b}" for a, b in pairs),
        5: " ".join(notice[:8]), 6: None, 7: "",
    }
    docs = spark.createDataFrame([(i, text, 0) for i, text in texts.items()], "doc_id long, text string, row int")
    labels = {row.doc_id: row.labels for row in scanned(docs).collect()}
    assert labels == {1: "bsd", 2: "bsd", 3: "", 4: "", 5: "", 6: "", 7: ""}


def test_longest_rising_sequence(spark):
    from rotolink.llm.license_scan import in_order

    rows = spark.createDataFrame([([3, 1, 2, 9, 4, 5],), ([5, 4, 3],), ([],), ([1, 1],)], "places array<int>")
    assert [row[0] for row in rows.select(in_order(rows["places"])).collect()] == [4, 1, 0, 1]


def test_long_words_are_counted_but_not_remembered():
    import os

    import sentencepiece

    from rotolink.llm.token_counts import counter

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        count = counter(file.read())
    texts = ["word " + "漢字" * 2000 + str(i) for i in range(5)]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert count(texts) == count(texts) == [len(ids) for ids in model.encode(texts)]
    known = next(cell.cell_contents for cell in count.__closure__ if isinstance(cell.cell_contents, dict) and " word" in cell.cell_contents)
    assert max(map(len, known)) < 100


def test_roles_that_look_like_the_template():
    from rotolink.llm.chat_format import CHAT, escape, opening, read_turn

    for role, text in [("user: x", "hi"), ("user", "x: hi"), ("a\\: ### b", " </turn> \\"), ("", ": ")]:
        assert read_turn(opening(role) + escape(text) + CHAT.closing) == (role, text)
