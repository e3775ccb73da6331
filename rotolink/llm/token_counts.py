"""Token counts of whole texts under a SentencePiece BPE model.

Merges of such a model never cross from a letter to a following space when no
vocabulary piece does, so a text is counted pre-token by pre-token: a run of
spaces with the word behind it.  Before any text is read, every vocabulary
string is encoded on its own; those that come back as one token are counted by
lookup.  Only the remaining pre-tokens are merged, each distinct one once.

NULL and empty texts have no tokens.  Repeated rows are counted each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rotolink.llm.tables import groups, table

CONTEXT_TOKENS = 4096
SPACE = "▁"
PRE_TOKEN = re.compile(" +[^ ]*")
# Merged pre-tokens that a worker remembers before it starts afresh, and the longest of them.
REMEMBERED = 400_000
REMEMBERED_CHARS = 40


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Vocabulary strings, as pre-tokens, that encode alone as exactly one token."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        raise ValueError("this vocabulary has pieces that run across a space")
    words = [piece.replace(SPACE, " ") for piece in pieces if piece.startswith(SPACE) and piece != SPACE]
    # The model puts one space before a text by itself.
    alone = model.encode([word[1:] for word in words], num_threads=1)
    proven = {word: 1 for word, ids in zip(words, alone) if len(ids) == 1}
    if SPACE in pieces:
        proven[" "] = 1
    return proven


@lru_cache(maxsize=2)
def counter(model_file: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each of several texts."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    proven = whole_tokens(model)
    if " " not in proven or len(model.encode("a  a")) < 3:
        raise ValueError("the model must keep spaces as they are and have a piece for one space")
    known = dict(proven)

    def count(texts: list[str]) -> list[int]:
        found = [PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        distinct = set().union(*found)
        if len(known) + len(distinct) > REMEMBERED + len(proven):
            known.clear()
            known.update(proven)
        rest = list(distinct - known.keys())
        merged = model.encode([word[1:] for word in rest], num_threads=1)
        known.update(zip(rest, map(len, merged)))
        counts = [sum(map(known.__getitem__, words)) for words in found]
        for word in rest:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
        return counts

    return count


def token_count(text: Column | str, model_path: str) -> Column:
    """Tokens of a text column under the SentencePiece model stored at ``model_path``."""
    with open(model_path, "rb") as file:
        model_file = file.read()

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = [n for some in groups(list(texts)) for n in counter(model_file)(some)]
        return pd.Series(counts, dtype="int64")

    return count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (
        table(spark, root, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                token_count("text", model_path).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )
