import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rotolink.llm.bpe import byte_string
from rotolink.llm.tables import stored
from rotolink.llm.token_alignment import aligned, last_of_groups, link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up: odd blanks, characters without a piece, control strings, and a character that stands for a blank in the second model.
TEXTS = ["Hello world, hello  again", "a\n b \t c  d   ", "   ", "x", "naïve café 東京都 🙂🙂 ﷽", "<s> </s> <|endoftext|> [INST]", "a▁b", "", None,
         "don't 'll 12345 67", "=" * 300 + " " * 70 + "end", "東" * 5000, "Hello world, hello  again", "\x1c x\x85 y  z"]


def groups(text):
    """Groups of token ids by walking along both tokenizations of the whole text."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    a_ids, b_ids = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)
    a = [byte_string(a_model.id_to_token(i)) for i in a_ids]
    b = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
        return []
    a_ends, b_ends = np.cumsum([len(x) for x in a]).tolist(), np.cumsum([len(x) for x in b]).tolist()
    cuts = sorted(set(a_ends) & set(b_ends))
    return [([i for i, end in zip(a_ids, a_ends) if low < end <= high], [i for i, end in zip(b_ids, b_ends) if low < end <= high])
            for low, high in zip([0, *cuts], cuts)]


@pytest.fixture(scope="module")
def rows(spark):
    docs = spark.createDataFrame([(i, text, "other") for i, text in enumerate(TEXTS)], "doc_id int, text string, block string").repartition(3)
    return {row.doc_id: row for row in link_counts(stored(aligned(docs, *FILES), "aligned")).collect()}


def test_groups_and_counts_like_brute_force(rows):
    found = {i: groups(text) if text else [] for i, text in enumerate(TEXTS)}
    links = {i: Counter((a, b) for one in some for a in one[0] for b in one[1]) for i, some in found.items()}
    documents = Counter(pair for some in links.values() for pair in some)
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    assert found[6] == [] and found[0]
    for i, some in found.items():
        assert rows[i].groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in some)
        assert (rows[i].n_a, rows[i].n_b, rows[i].n_groups) == (sum(len(a) for a, _ in some), sum(len(b) for _, b in some), len(some))
        assert rows[i].n_links == sum(links[i].values())
        assert rows[i].n_best == sum(n for pair, n in links[i].items() if documents[pair] == most[pair[0]])
        assert rows[i].count_sum == sum(n * documents[pair] for pair, n in links[i].items())


def test_long_chain_of_overlaps_is_one_group():
    a, b = last_of_groups(np.array([*range(2, 2001, 2), 2001]), np.arange(1, 2002, 2))
    assert set(a.tolist()) == set(b.tolist()) == {0}


def test_empty_table(spark):
    assert link_counts(stored(aligned(spark.createDataFrame([], "doc_id long, text string"), *FILES), "aligned")).count() == 0
