"""Remove passages that already stand elsewhere in the corpus.

A window of words is removed if the same words also start earlier: in a document
with a smaller id, or further up in the same one.  Windows are judged on the
texts as given, not on what is left of them.

Repeats are found level by level, each twice as long as the one before.  At the
first level every window is represented by the half inside it that has the
smallest hash.  Equal windows have equal halves, and only one word in six starts
a half that has to be compared.  Windows whose half occurs once cannot repeat.
The others go on to the next level and are compared at full length; what repeats
at greater lengths consists of them.  Where all windows of one half also stand
earlier, side by side, they are settled at the first level.

What repeats within a block of documents is settled there, and each block sends a
passage only once or twice, so a passage found everywhere does not gather in one
task.  Full windows are compared by 96 bits of hash or more.

NULL and empty texts have no words.  Rows that repeat a document's id and text
are one document and keep the same words.  Of different texts under one id, or
without an id, the one with the smaller hash comes first; rows without an id come
before all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink.llm.tables import table
from rotolink.llm.word_windows import least_offsets, mixed, run_hashes, slices, words

WINDOW_WORDS = 20
FIRST_ID = -(1 << 63)
# A place is the number of a word; for settled windows, the number of windows in a row is added above 32 bits.
PLACES = "id long, version int, place long, hash long, more long, settled boolean"
PLACE_COLUMNS = ["id", "version", "place", "hash", "more", "settled"]


class Block:
    """The words of some documents, one document after the other in order of their ids."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        batch = batch.take(pa.array(np.lexsort((batch["version"].to_numpy(), batch["id"].to_numpy()))))
        repeated = equal_to_last(batch["id"].to_numpy(), batch["version"].to_numpy())
        self.batch = batch = batch.take(pa.array(np.flatnonzero(~repeated)))
        found = words(batch["text"])
        self.words, lengths = found.hashes(), found.counts
        self.start = np.cumsum(lengths) - lengths
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.window, half = window, window // 2
        self.halves = run_hashes(self.words, half)
        inside = np.arange(len(self.words)) + window <= (self.start + lengths)[self.row]
        self.windows = np.flatnonzero(inside)
        # The half that represents each window.
        self.half = self.windows + (least_offsets(self.halves, window - half + 1)[self.windows] if len(self.windows) else 0)

    def whole(self, at: np.ndarray, seed: int = 0) -> np.ndarray:
        """The hashes of full windows."""
        return mixed(self.halves[at], self.halves[at + self.window // 2], seed)

    def places(self, at: np.ndarray, place: np.ndarray, hashes: np.ndarray, more: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
        row = self.row[at]
        # Settled rows only pass through, so they are spread by their place.
        hashes = np.where(settled, at.astype("u8") * np.uint64(0x9E3779B97F4A7C15), hashes).view("i8")
        more = np.where(settled, 0, more.view("i8"))
        return pa.RecordBatch.from_arrays(
            [self.batch["id"].take(pa.array(row)), self.batch["version"].take(pa.array(row)), *map(pa.array, (place, hashes, more, settled))],
            names=PLACE_COLUMNS)

    def settled_runs(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of runs of neighbouring windows, and the place of each run."""
        at = np.sort(at)
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(self.row[at], prepend=-1) != 0))
        runs = at[first]
        return runs, runs - self.start[self.row[runs]] + (np.diff(first, append=len(at)) << 32)


def equal_to_last(*columns: np.ndarray) -> np.ndarray:
    same = np.ones(len(columns[0]), bool)
    same[:1] = False
    for column in columns:
        same[1:] &= column[1:] == column[:-1]
    return same


def nth(same: np.ndarray) -> np.ndarray:
    """Place of each row within its group, where ``same`` marks the rows that go on with a group."""
    first = np.flatnonzero(~same)
    return np.arange(len(same)) - np.repeat(first, np.diff(first, append=len(same)))


def _halves(window: int):
    """A row for each half that represents windows; a negative place marks windows that all stand earlier."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            block = Block(batch, window)
            first = np.flatnonzero(np.diff(block.half, prepend=-1))
            last = np.append(first[1:], len(block.half))[:len(first)] - 1
            at, start, end = block.half[first], block.windows[first], block.windows[last]
            # The first and the last window of a half overlap, so they stand for all words of its windows.
            around = mixed(block.whole(start), block.whole(end) + (end - start).astype("u8"), 0)
            half = block.halves[at] >> np.uint64(16)
            order = np.lexsort((around, half))
            at, half, around = at[order], half[order], around[order]
            copy, settled = equal_to_last(half, around), nth(equal_to_last(half)) >= 2
            place = at - block.start[block.row[at]]
            yield block.places(at, np.where(settled & copy, -1 - place, place), half, around, settled)
    return run


def _windows(window: int):
    """A row for each window whose half repeats, and one for each run of windows that are known to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            block = Block(batch, window)
            lists = block.batch["places"]
            start = np.repeat(block.start, lists.value_lengths().fill_null(0).to_numpy())
            found = lists.flatten().to_numpy()
            state = np.zeros(len(block.words) + 1, np.int8)
            state[start + np.where(found < 0, -1 - found, found)] = np.where(found < 0, 2, 1)
            state = state[block.half]
            at = block.windows[state == 1]
            whole, more = block.whole(at), block.whole(at, seed=1 << 20) >> np.uint64(32)
            order = np.lexsort((more, whole))
            at, whole, more = at[order], whole[order], more[order]
            again = equal_to_last(whole, more)
            runs, places = block.settled_runs(np.concatenate((at[again], block.windows[state == 2])))
            at, whole, more = at[~again], whole[~again], more[~again]
            none = np.zeros(len(runs), "u8")
            yield block.places(
                np.concatenate((at, runs)), np.concatenate((at - block.start[block.row[at]] + (1 << 32), places)),
                np.concatenate((whole, none)), np.concatenate((more, none)), np.arange(len(at) + len(runs)) >= len(at))
    return run


def _kept(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"]):
                left = (text or b"").split()
                n_words.append(len(left))
                if places.is_valid:
                    runs = places.values.to_numpy()
                    at = runs & 0xFFFFFFFF
                    opened = np.bincount(at, minlength=n_words[-1] + 1)
                    closed = np.bincount(at + (runs >> 32) + (window - 1), minlength=n_words[-1] + 1)
                    left = list(compress(left, np.cumsum(opened - closed) == 0))
                n_removed.append(n_words[-1] - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "hash") -> Iterator[pa.Table]:
    """Rows that come sorted by ``key``, with all rows of a key together."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def _repeated(halves: bool):
    """The places that repeat; of halves all that repeat, of windows all but the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            id_, version, place, hash_, more, settled = (rows[name].to_numpy() for name in PLACE_COLUMNS)
            order = np.lexsort((place, version, id_, more, settled, hash_))
            id_, version, place, hash_, more, settled = (c[order] for c in (id_, version, place, hash_, more, settled))
            again = equal_to_last(hash_, settled, more)
            # A repeated row is no later place than the first one.
            first = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
            again &= (id_ != id_[first]) | (version != version[first]) | (place != place[first])
            if halves:
                place = np.where(again & ~settled, -1 - place, place)
                again = equal_to_last(hash_, settled)
                again[:-1] |= again[1:]
            found = settled | again
            yield pa.RecordBatch.from_arrays([pa.array(column[found]) for column in (id_, version, place)],
                                             names=["_id", "_version", "place"])
    return run


def _by_document(places: DataFrame, halves: bool) -> DataFrame:
    return (places.repartition("hash").sortWithinPartitions("hash")
            .mapInArrow(_repeated(halves), "_id long, _version int, place long")
            .groupBy("_id", "_version").agg(F.collect_list("place").alias("places")))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text's words without those of repeated windows, one space apart.

    ``docs`` has doc_id and text; ``window`` is an even number of words.
    """
    if window < 2 or window % 2:
        raise ValueError("the window must be an even number of words")
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("id"),
        (F.lit(0) if unique else F.coalesce(F.hash("text"), F.lit(0))).alias("version"))

    def with_places(places: DataFrame) -> DataFrame:
        # The same columns each time, so that Spark moves the texts once for both levels.
        return texts.join(places, (texts["id"] == places["_id"]) & (texts["version"] == places["_version"]), "left").select(
            "doc_id", "text", "id", "version", "places")

    halves = _by_document(texts.select("id", "version", "text").mapInArrow(_halves(window), PLACES), halves=True)
    windows = _by_document(with_places(halves).mapInArrow(_windows(window), PLACES), halves=False)
    return (with_places(windows).mapInArrow(_kept(window), "doc_id long, n_words long, n_removed long, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of words, of removed ones, and a digest of what is kept."""
    return without_repeated_passages(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
