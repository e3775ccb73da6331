"""Align the tokens of two tokenizers on the same texts, and count which tokens stand for which.

Places where tokens of both end cut a text into groups.  To find them, every token
points to the token farthest to the right that it overlaps.  Following the pointers
of all tokens at once, and doubling the step each time, leads every token to the
last one of its group.

Tokens never run across a space that follows another character.  So each distinct
word of a block of documents is encoded and aligned once, and a document's groups
are those of its words.

A pair of tokens is linked in a document if both are in one group there.  Each
block lists its distinct pairs; Spark counts the documents of each pair over all
blocks and sends the counts back to the blocks that asked.  A common pair thus
costs one row a block, however many documents have it.

Texts get one space in front, as the second tokenizer adds one by itself.  NULL and
empty texts, and texts that either tokenizer does not give back byte by byte, have no
tokens and count for nothing.  Repeated rows count each time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink.llm.bpe import TreeEncoder
from rotolink.llm.tables import stored, table
from rotolink.llm.word_windows import Words, slices

# A worker holds some 100 bytes for each byte of a block.
BLOCK_BYTES = 2_000_000
# Bytes that can end a blank character; a space behind one may belong to the same token.
MAYBE_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
ALIGNED = ("doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<int>, times array<int>, listed array<long>, documents array<int>")


class Tokenizers:
    """A byte-level BPE and a SentencePiece model, with the bytes of their tokens."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        self.a = TreeEncoder(byte_bpe, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = np.zeros(max(self.a.n_bytes) + 1, "i8")
        self.a_bytes[list(self.a.n_bytes)] = list(self.a.n_bytes.values())
        self.pieces = [self.piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = np.array([len(piece) for piece in self.pieces])
        self.numbers = [str(i) for i in range(max(len(self.a_bytes), len(self.pieces)))]
        if any(b" " in piece.lstrip(b" ") for piece in self.pieces):
            raise ValueError("this vocabulary has pieces that run across a space")

    def encode_a(self, found: list[bytes], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words under the first tokenizer, and how many each has."""
        # Words that end in a blank, and very long ones, are encoded alone; all others in one text.
        alone = [i for i, text in enumerate(texts) if text[-1:].isspace() or len(text) > self.a.leaf_chars]
        joined = np.ones(len(found), bool)
        joined[alone] = False
        together = np.array(self.a.merge.encode_ordinary("".join(compress(texts, joined))), "i8")
        ends = np.cumsum(np.fromiter(map(len, compress(found, joined)), "i8", joined.sum()))
        of_joined = np.searchsorted(ends, np.cumsum(self.a_bytes[together]))
        ids, sizes = flat(self.a.encode([texts[i] for i in alone]))
        word = np.concatenate((np.flatnonzero(joined)[of_joined], np.repeat(np.array(alone, "i8"), sizes)))
        order = np.argsort(word, kind="stable")
        return np.concatenate((together, ids))[order], np.bincount(word, minlength=len(found))

    def piece(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
        if self.b.is_control(i) or self.b.is_unknown(i) or self.b.is_unused(i):
            return b""
        return self.b.id_to_piece(i).replace("▁", " ").encode()


@lru_cache(maxsize=2)
def tokenizers(byte_bpe: str, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_bpe, piece_model)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some lists, and how many each has."""
    sizes = np.fromiter(map(len, lists), "i8", len(lists))
    return np.fromiter(chain.from_iterable(lists), "i8", sizes.sum()), sizes


def last_of_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of two tokenizations of one text, the number of its group.

    Tokens are given by the bytes they end at; both tokenizations cover the whole text.
    """
    n = len(a_ends)
    if not n:
        return np.empty(0, "i8"), np.empty(0, "i8")
    # The last token of the other kind that starts before a token ends.
    b_over = np.searchsorted(np.concatenate(([0], b_ends[:-1])), a_ends) - 1
    a_over = np.searchsorted(np.concatenate(([0], a_ends[:-1])), b_ends) - 1
    # First come the tokens of the first kind, then the others. Where both end together, the second one is the last.
    to = np.concatenate((n + b_over, np.where(a_ends[a_over] > b_ends, a_over, n + np.arange(len(b_ends)))))
    while True:
        further = to[to]
        if np.array_equal(further, to):
            break
        to = further
    last = np.zeros(len(to), bool)
    last[to] = True
    group = (np.cumsum(last) - 1)[to]
    return group[:n], group[n:]


def words(texts: pa.BinaryArray) -> Words:
    """Parts of texts that both tokenizers encode on their own: each begins with a space behind another character.

    A single space at the end of a text stays with the word before it, as the second tokenizer gives no piece for it alone.
    """
    offsets = np.frombuffer(texts.buffers()[1], "i4")[texts.offset:texts.offset + len(texts) + 1].astype("i8")
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    cut = data == 32
    cut[1:] &= ~MAYBE_BLANK[data[:-1]]
    filled = np.diff(offsets) > 0
    cut[offsets[1:][filled] - 1] = False
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    return Words(data, starts, np.append(starts[1:], len(data))[:len(starts)], np.diff(np.searchsorted(starts, offsets)))


class AlignedWords:
    """Groups and linked pairs of some distinct words."""

    def __init__(self, found: list[bytes], use: Tokenizers):
        texts = [word.decode() for word in found]
        a_ids, self.n_a = use.encode_a(found, texts)
        b_ids, self.n_b = flat(use.b.encode([text[1:] for text in texts], num_threads=1))
        of_a, of_b = np.repeat(np.arange(len(found)), self.n_a), np.repeat(np.arange(len(found)), self.n_b)
        # Whether the pieces give a word back.
        given = b"".join(map(use.pieces.__getitem__, b_ids.tolist()))
        ends = np.cumsum(np.bincount(of_b, weights=use.b_bytes[b_ids], minlength=len(found)).astype("i8")).tolist()
        self.right = np.array([given[start:end] == word for start, end, word in zip([0, *ends], ends, found)], bool)
        keep_a, keep_b = self.right[of_a], self.right[of_b]
        a_ids, of_a, b_ids, of_b = a_ids[keep_a], of_a[keep_a], b_ids[keep_b], of_b[keep_b]
        a_group, b_group = last_of_groups(np.cumsum(use.a_bytes[a_ids]), np.cumsum(use.b_bytes[b_ids]))
        n_groups = int(b_group[-1]) + 1 if len(b_group) else 0
        of_group = np.zeros(n_groups, "i8")
        of_group[b_group] = of_b
        self.n_groups = np.bincount(of_group, minlength=len(found))
        self.write(a_ids, a_group, b_ids, b_group, of_group, use.numbers)
        self.link(a_ids, a_group, b_ids, b_group, of_group, n_groups)

    def write(self, a_ids, a_group, b_ids, b_group, of_group, numbers) -> None:
        """Each word's groups as text."""
        group = np.concatenate((a_group, b_group))
        order = np.argsort(group, kind="stable")
        ids, group, is_b = np.concatenate((a_ids, b_ids))[order], group[order], order >= len(a_ids)
        mark = np.zeros(len(ids), "i8")
        mark[:-1] = np.where(group[1:] != group[:-1], 2, is_b[1:] != is_b[:-1])
        parts = "".join(chain.from_iterable(zip(map(numbers.__getitem__, ids.tolist()), map(",|;".__getitem__, mark.tolist()))))
        width = np.searchsorted(10 ** np.arange(1, 10), ids, "right") + 2
        ends = np.cumsum(np.bincount(of_group[group], weights=width, minlength=len(self.right)).astype("i8")).tolist()
        self.text = [parts[start:max(start, end - 1)] for start, end in zip([0, *ends], ends)]

    def link(self, a_ids, a_group, b_ids, b_group, of_group, n_groups) -> None:
        """(first, pairs, times): every word's linked pairs of ids, and how often it links each."""
        def distinct(ids, group):
            keys, times = np.unique(group << 20 | ids, return_counts=True)
            return keys & 0xFFFFF, times, np.searchsorted(keys, np.arange(n_groups + 1) << 20)

        (a, a_times, a_first), (b, b_times, b_first) = distinct(a_ids, a_group), distinct(b_ids, b_group)
        wide = np.diff(b_first)
        size = np.diff(a_first) * wide
        group = np.repeat(np.arange(n_groups), size)
        k = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
        at_a, at_b = a_first[group] + k // wide[group], b_first[group] + k % wide[group]
        self.pairs, self.times = a[at_a] << 32 | b[at_b], a_times[at_a] * b_times[at_b]
        self.first = np.searchsorted(of_group[group], np.arange(len(self.right) + 1))


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values, kind))


def _aligned_block(batch: pa.RecordBatch, block: int, use: Tokenizers) -> Iterator[pa.RecordBatch]:
    found, n = words(batch["text"]), len(batch)
    _, first, word = np.unique(found.hashes(), return_index=True, return_inverse=True)
    data = found.data.tobytes()
    aligned = AlignedWords([data[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())], use)
    row = np.repeat(np.arange(n), found.counts)
    good = found.counts > 0
    good[row[~aligned.right[word]]] = False
    used = good[row]
    row, word = row[used], word[used]

    sums = [np.bincount(row, weights=values[word], minlength=n).astype("i8")
            for values in (aligned.n_a, aligned.n_b, aligned.n_groups)]
    ends = np.searchsorted(row, np.arange(n + 1)).tolist()
    groups = [";".join(map(aligned.text.__getitem__, word[a:b].tolist())) for a, b in zip(ends, ends[1:])]

    # Each document's distinct words, then its distinct pairs.
    key, often = np.unique(row << 32 | word, return_counts=True)
    row, word = key >> 32, key & 0xFFFFFFFF
    size = np.diff(aligned.first)[word]
    at = np.repeat(aligned.first[word] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    listed, place = np.unique(aligned.pairs, return_inverse=True)
    key = np.repeat(row, size) << 32 | place[at]
    order = np.argsort(key)
    key, times = key[order], (aligned.times[at] * np.repeat(often, size))[order]
    start = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.add.reduceat(times, start) if len(start) else start
    row, place = key[start] >> 32, key[start] & 0xFFFFFFFF
    links = np.bincount(row, weights=times, minlength=n).astype("i8")
    documents = np.bincount(place, minlength=len(listed))
    per_row = np.bincount(row, minlength=n)

    blocks, none = pa.array(np.full(n, block)), pa.nulls(n, pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays(
        [batch["doc_id"], blocks, *map(pa.array, sums), pa.array(links), pa.array(groups, pa.string()),
         lists(place, per_row, pa.int32()), lists(times, per_row, pa.int32()), none, pa.nulls(n, pa.list_(pa.int32()))], names=NAMES)
    # One more row has the pairs of the whole block.
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(1, pa.int64()), pa.array([block]), *[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.string()),
         *[pa.nulls(1, pa.list_(pa.int32()))] * 2, lists(listed, [len(listed)], pa.int64()), lists(documents, [len(listed)], pa.int32())],
        names=NAMES)


NAMES = [column.split()[0] for column in ALIGNED.split(", ")]


def aligned(docs: DataFrame, byte_bpe_path: str, piece_model_path: str) -> DataFrame:
    """Per document its numbers of tokens, groups and links, and the groups as text.

    Groups read ``a1,a2|b1;a3|b2``: ids of the first tokenizer, then those of the second.  Further columns hold each
    document's linked pairs as places in the list of its block, which comes as a row of its own.  ``docs`` has doc_id and text.
    """
    with open(byte_bpe_path, encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(piece_model_path, "rb") as file:
        piece_model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use, part = tokenizers(byte_bpe, piece_model), TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, size=BLOCK_BYTES)):
            yield from _aligned_block(batch, (part << 32) + i, use)

    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text"))
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(text, F.lit("")).cast("binary").alias("text")).mapInArrow(run, ALIGNED)


def _with_counts(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up the counts of each document's links; both tables are of one block."""
    count, best = np.zeros(len(pairs), "i8"), np.zeros(len(pairs), bool)
    at = pairs["place"].to_numpy()
    count[at], best[at] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    documents = documents.combine_chunks()
    place, times = (documents[c].combine_chunks().flatten().to_numpy() for c in ("pairs", "times"))
    row = np.repeat(np.arange(len(documents)), documents["pairs"].combine_chunks().value_lengths().to_numpy())

    def total(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(documents), "i8")
        np.add.at(out, row, values)
        return out

    return documents.drop_columns(["pairs", "times", "block"]).append_column("n_best", pa.array(total(times * best[place]))).append_column(
        "count_sum", pa.array(total(times * count[place])))


def link_counts(parts: DataFrame) -> DataFrame:
    """The documents of ``parts``, a stored result of ``aligned``, with two sums over their links.

    ``count_sum`` adds up how many documents hold each linked pair; ``n_best`` counts the links to the token that the
    first one is linked to in most documents.
    """
    asked = (parts.where("listed IS NOT NULL")
             .select(F.col("block").alias("asked_by"), F.posexplode(F.arrays_zip("listed", "documents")).alias("place", "of"))
             .select("asked_by", "place", F.col("of.listed").alias("pair"), "of.documents"))
    counts = asked.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("a", F.shiftright("pair", 32))
    counts = stored(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    replies = (asked.drop("documents").join(counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pair")
               .select("asked_by", "place", "count", "best"))
    documents = parts.where("listed IS NULL").drop("listed", "documents")
    kept = [field for field in documents.schema if field.name not in ("pairs", "times", "block")]
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept) + ", n_best long, count_sum long"
    return documents.groupBy("block").cogroup(replies.groupBy("asked_by")).applyInArrow(_with_counts, schema)


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    parts = aligned(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    parts = stored(parts.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned")
    return link_counts(parts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
