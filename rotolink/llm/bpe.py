"""Encode texts with a byte-level BPE tokenizer file, and decode ids back.

A text longer than a leaf is halved until its parts fit.  The parts are encoded
side by side and joined pairwise up the tree.  At each join a window of tokens
from both sides is encoded anew and grown until its outer tokens equal those
already found on either side; inside it, nothing of the cut remains.

NULL and empty texts give no ids; no ids decode to an empty text.  Repeated rows are
encoded each.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rotolink.llm.tables import groups, table
from rotolink.llm.word_windows import slices

LEAF_CHARS = 4096
# How a byte-level tokenizer splits a text before it merges bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
# Tokens on each side that have to agree before a join is accepted.
AGREED = 4
# Bytes that a byte-level vocabulary writes as characters from 256 on.
HIDDEN = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b > 173)]


def byte_string(piece: str) -> bytes:
    """The bytes that a byte-level vocabulary string stands for.

    Printable Latin-1 characters stand for themselves.
    """
    return bytes(ord(c) if ord(c) < 256 else HIDDEN[ord(c) - 256] for c in piece)


class TreeEncoder:
    """Encodes texts as the tokenizer of the file would encode each in one piece.

    With ``plain``, the strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_file: str, leaf_chars: int = LEAF_CHARS, plain: bool = False):
        settings = json.loads(tokenizer_file)
        if settings["normalizer"] or settings["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("only byte-level tokenizers without a normalizer are supported")
        added = settings["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("added tokens that take up their surroundings are not supported")
        special = {t["content"]: t["id"] for t in added}
        self.added = {} if plain else special
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        vocabulary = {byte_string(piece): i for piece, i in settings["model"]["vocab"].items() if piece not in special}
        self.n_bytes = {i: len(piece) for piece, i in vocabulary.items()}
        merged = [byte_string("".join(pair if isinstance(pair, list) else pair.split(" ")))
                  for pair in settings["model"]["merges"]]
        if [vocabulary[piece] for piece in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("token ids must follow the order of the merges")
        self.merge = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens=special)
        self.leaf_chars = leaf_chars

    def leaves(self, text: str) -> list[str]:
        if len(text) <= self.leaf_chars:
            return [text]
        half = len(text) // 2
        return self.leaves(text[:half]) + self.leaves(text[half:])

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.added and max(map(len, texts), default=0) <= self.leaf_chars:
            return [self.merge.encode_ordinary(text) for text in texts]
        plan, leaves = [], []
        for text in texts:
            parts = self.cut.split(text) if self.added else [text]
            plan.append([])
            for part in parts:
                own = [] if part in self.added else self.leaves(part) if part else []
                plan[-1].append((self.added.get(part), len(own)))
                leaves += own
        encoded = map(self.merge.encode_ordinary, leaves)
        cut = iter(leaves)
        out = []
        for parts in plan:
            ids: list[int] = []
            for special, n in parts:
                if special is not None:
                    ids.append(special)
                elif n == 1:
                    next(cut)
                    ids += next(encoded)
                elif n:
                    ids += self.join([(next(encoded), next(cut).encode()) for _ in range(n)])
            out.append(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        return self.merge.decode_bytes(ids).decode(errors="replace")

    def join(self, parts: list[tuple[list[int], bytes]]) -> list[int]:
        """Join neighbouring parts pairwise until one is left."""
        while len(parts) > 1:
            pairs = [self.join_two(*parts[i], *parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[2 * len(pairs):]
        return parts[0][0]

    def join_two(self, left: list[int], left_text: bytes, right: list[int], right_text: bytes):
        text, reach = left_text + right_text, 2 * AGREED
        while True:
            i, start = self.edge(left, len(left) - reach, left_text, -1)
            j, end = self.edge(right, reach, right_text, 1)
            window = self.merge.encode_ordinary(text[start:len(left_text) + end].decode())
            if (i == 0 or window[:AGREED] == left[i:i + AGREED]) and (
                    j == len(right) or window[-AGREED:] == right[j - AGREED:j]):
                return left[:i] + window + right[j:], text
            reach *= 2

    def edge(self, ids: list[int], at: int, text: bytes, step: int) -> tuple[int, int]:
        """The first token boundary from ``at`` on, going outwards, that splits no character."""
        at = min(max(at, 0), len(ids))
        if step < 0:
            offset = len(text) - sum(self.n_bytes[x] for x in ids[at:])
        else:
            offset = sum(self.n_bytes[x] for x in ids[:at])
        while 0 < at < len(ids) and text[offset] & 0xC0 == 0x80:
            offset += step * self.n_bytes[ids[at if step > 0 else at - 1]]
            at += step
        return at, offset


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TreeEncoder:
    return TreeEncoder(tokenizer_file)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids of a text column under the tokenizer file at ``tokenizer_path``."""
    tokenizer_file = _read(tokenizer_path)

    @pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        rows = [np.array(ids, dtype=np.int32)
                for some in groups(list(texts)) for ids in encoder(tokenizer_file).encode(some)]
        return pd.Series(rows, dtype=object)

    return ids(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """The text that a column of token ids stands for, special tokens included."""
    tokenizer_file = _read(tokenizer_path)

    @pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        return pd.Series([encoder(tokenizer_file).decode(row.tolist()) for row in rows], dtype=object)

    return text(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>")))


def round_trips(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document its token ids, their number, and digests of the ids and of the text they decode to.

    One pass encodes, decodes and digests a few megabytes of text at a time, so a task holds one tokenizer and few ids.
    """
    tokenizer_file = _read(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = encoder(tokenizer_file)
        for batch in slices(batches, size=2_000_000):
            ids = use.encode([text or "" for text in batch["text"].to_pylist()])
            digests = [[hashlib.sha256(data).hexdigest() for data in digested] for digested in (
                (",".join(map(str, one)).encode() for one in ids), (use.decode(one).encode() for one in ids))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, ids), pa.int64()), *map(pa.array, digests), pa.array(ids, pa.list_(pa.int32()))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; ids and decoded text are given as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trips(table(spark, root, "documents"), path).drop("ids")
