"""Toxicity scores from a subsequence string kernel and a linear SVM.

The kernel compares two words by the four-letter subsequences they share; a
subsequence may skip up to two letters, and counts half for each one skipped.
Inserted letters, punctuation or spaces thus cost an insult some weight but do
not hide it.  Nyström landmarks (the words picked most often from the labelled texts) turn the kernel
into a feature map for the SVM.  Because the kernel is a sum over subsequences,
the trained machine folds into one weight per subsequence, and a word's margin
is the sum over the subsequences it has.  A text scores as its worst word does.

Labels say which texts are toxic, not where.  Training therefore starts from the
word of each toxic text whose letters are most typical of toxic texts, and twice
replaces it by the word that the trained machine finds worst.

Letters of all scripts count.  Words under four letters are filled up to four, so
they match only as a whole.  Scripts that put no spaces between words are read as
overlapping words of five characters.

NULL and empty texts have no words and get the lowest score.  Without labels of
both kinds nothing can be learnt and every text scores 0.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rotolink.llm.tables import table

REJECTED_FROM = 0.3
# Labelled texts of each kind that the machine is fitted on, and their greatest length.
SAMPLE_TEXTS = 1_000
SAMPLE_CHARS = 6_000
LANDMARKS = 256

# Codes of letters: 1 to 26 for a to z, one that fills up short words, and 27 that all other letters share.
FILLER, OTHERS, LETTERS = 27, 28, 55
# Characters of scripts without spaces have two codes each; until they are cut into words, both are held as one number.
UNSPACED = 64
NO_LETTER, UNKNOWN = 1000, 1001
# Offsets of a subsequence's second to fourth letter, and its weight.
SUBSEQUENCES = [(*pair, last, 0.5 ** (last - 3)) for last in (3, 4, 5) for pair in combinations(range(1, last), 2)]
# Digits and signs that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}


# Thai, Lao, Tibetan, Burmese, Khmer, kana, Chinese characters and Korean syllables.
WITHOUT_SPACES = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u9fff\uac00-\ud7a3\uf900-\ufaff\U00020000-\U0003ffff]")


BLANK = re.compile(r"\s")


def _letter(char: str) -> int:
    if char.isspace():
        return 0
    char = LOOKALIKES.get(char, char)
    base = char if "\uac00" <= char <= "\ud7a3" else unicodedata.normalize("NFKD", char)[0].lower()[0]
    name = unicodedata.name(base, "")
    latin = re.match(r"LATIN SMALL LETTER (?:DOTLESS )?([A-Z])\b", name)
    if latin:
        return ord(latin[1]) - 64
    # Vowel signs are letters too; other marks are accents.
    if not (base.isalpha() or re.search("VOWEL|SARA", name)):
        return NO_LETTER
    return UNSPACED + ord(base) % 27 ** 2 if WITHOUT_SPACES.match(base) else OTHERS + ord(base) % 27


# By code point; filled in as characters turn up.
LETTER = np.full(0x110000, UNKNOWN, np.uint16)
LETTER[:256] = [_letter(chr(point)) for point in range(256)]


def _letter_codes(text: str) -> np.ndarray:
    try:
        return LETTER[np.frombuffer(text.encode("latin-1"), np.uint8)]
    except UnicodeEncodeError:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = LETTER[points]
    new = codes == UNKNOWN
    if new.any():
        for point in np.unique(points[new]).tolist():
            LETTER[point] = _letter(chr(point))
        codes = LETTER[points]
    return codes


def _cut_unspaced(codes: np.ndarray, chars: int = 5, step: int = 2) -> np.ndarray:
    """Move runs of characters without spaces to the end, as overlapping words that hold any four neighbours together."""
    at = np.flatnonzero(codes >= UNSPACED)
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    lengths = np.diff(first, append=len(at))
    offset = np.arange(len(at)) - np.repeat(first, lengths)
    left = np.repeat(lengths, lengths) - offset
    starts = (offset % step == 0) & ((offset == 0) | (left > chars - step))
    places = at[starts][:, None] + np.arange(chars)
    inside = np.arange(chars) < left[starts][:, None]
    values = codes[places].astype(np.int32) - UNSPACED
    words = np.zeros((len(places), 2 * chars + 1), codes.dtype)
    words[:, 0:-1:2] = np.where(inside, OTHERS + values // 27, 0)
    words[:, 1::2] = np.where(inside, OTHERS + values % 27, 0)
    return np.concatenate((np.where(codes >= UNSPACED, 0, codes), words.ravel(), np.zeros(6, codes.dtype)))


def letters(text: str) -> np.ndarray:
    """Codes of a text's letters, accents dropped, with a 0 before and after each word.

    Punctuation vanishes, and so do the spaces between letters that stand alone.
    """
    codes = _letter_codes(text)
    codes = np.concatenate(([0], codes[codes != NO_LETTER], [0, 0, 0, 0, 0, 0])).astype(np.uint16)
    gap = codes == 0
    alone = np.zeros(len(codes), bool)
    alone[1:-1] = ~gap[1:-1] & gap[:-2] & gap[2:]
    spaced = np.zeros(len(codes), bool)
    spaced[1:-1] = gap[1:-1] & alone[:-2] & alone[2:]
    codes = codes[~spaced]
    if (codes >= UNSPACED).any():
        codes = _cut_unspaced(codes)
    edges = np.flatnonzero(np.diff(codes > 0)) + 1
    missing = np.maximum(4 - (edges[1::2] - edges[::2]), 0)
    return np.insert(codes.astype(np.uint8), np.repeat(edges[1::2], missing), FILLER)


def subsequences(codes: np.ndarray):
    """(ids, within, weight) for each shape: the subsequence that starts at every letter, and
    whether it ends in the same word."""
    n = len(codes) - 5
    wide = codes.astype(np.int32)
    pairs = {d: wide[:len(codes) - d] * LETTERS + wide[d:] for d in (1, 2, 3, 4)}
    inside = wide[:n] > 0
    for d in (1, 2):
        inside = inside & (wide[d:n + d] > 0)
    for last in (3, 4, 5):
        inside = inside & (wide[last:n + last] > 0)
        for b, c, end, weight in SUBSEQUENCES:
            if end == last:
                yield pairs[b][:n] * LETTERS ** 2 + pairs[end - c][c:c + n], inside, weight


def word_margins(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of each word and the sum of its subsequences' weights."""
    total = np.zeros(len(codes) - 5, np.float32)
    for ids, inside, weight in subsequences(codes):
        total += weights[ids] * (inside * np.float32(weight))
    before = np.flatnonzero((codes[:-6] == 0) & (codes[1:-5] > 0))
    return before + 1, np.add.reduceat(total, before) if len(before) else total[:0]


def blocks(text: str, size: int = 1_000_000, overlap: int = 100) -> Iterator[str]:
    """A long text in parts that begin and end at blanks and overlap, so that each word is whole in one of them."""
    start = 0
    while len(text) - start > size:
        blank = BLANK.search(text, start + size, start + size + 10_000)
        end = blank.start() if blank else start + size
        yield text[start:end]
        before = text.rfind(" ", start + 1, end - overlap)
        start = before if before > 0 else end - overlap
    yield text[start:]


def worst_margin(text: str, weights: np.ndarray) -> float:
    """The largest word margin of a text."""
    return max(float(word_margins(letters(part), weights)[1].max(initial=0.0)) for part in blocks(text))


def _kernel(words: list[np.ndarray], marks: list[np.ndarray]) -> np.ndarray:
    """Kernel values of words against landmarks, and the landmarks' subsequences with their weights."""
    def parts(some):
        codes, row = np.concatenate(some), np.repeat(np.arange(len(some)), [len(word) for word in some])
        found = [(row[:-5][inside], ids[inside], np.full(inside.sum(), weight))
                 for ids, inside, weight in subsequences(codes)]
        return map(np.concatenate, zip(*found))

    rows, ids, values = parts(marks)
    known, at = np.unique(ids, return_inverse=True)
    features = np.zeros((len(known), len(marks)))
    np.add.at(features, (at, rows), values)
    features /= np.maximum(np.sqrt((features ** 2).sum(axis=0)), 1e-9)
    rows, ids, values = parts(words)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    hit = known[at] == ids
    out = np.zeros((len(words), len(marks)))
    # Some at a time, as each one takes up a row of features.
    found = np.flatnonzero(hit)
    for some in np.array_split(found, len(found) // 10_000 + 1):
        np.add.at(out, rows[some], features[at[some]] * values[some, None])
    return out, known, features


def _svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, both classes weighing the same; Newton steps."""
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        loss = np.maximum(0, 1 - y * (x @ w))
        on = loss > 0
        slope = ridge * w - (x[on] * (share * y * loss)[on, None]).sum(axis=0)
        step = np.linalg.solve((x[on] * share[on, None]).T @ x[on] + np.diag(ridge), slope)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(texts: list[str], toxic: list[int], seed: int = 7) -> tuple[np.ndarray, float, float] | None:
    """(weight of each subsequence, slope, offset): a text's score is a logistic curve of its worst margin."""
    y = np.array(toxic, bool)
    if not y.any() or y.all():
        return None
    rng = np.random.default_rng(seed)
    coded = [letters(text) for text in texts]
    # How much more often each run of four letters occurs in toxic texts than in others.
    texts_with = []
    for kind in (False, True):
        runs = [next(subsequences(codes)) for codes, label in zip(coded, y) if label == kind]
        texts_with.append(np.unique(np.concatenate([np.unique(ids[inside]) for ids, inside, _ in runs]), return_counts=True))
    often = np.unique(np.concatenate([ids for ids, _ in texts_with]))
    seen = np.zeros((2, len(often)), np.float32)
    for kind, (ids, counts) in enumerate(texts_with):
        seen[kind, np.searchsorted(often, ids)] = counts
    often, seen = often[seen.sum(axis=0) >= 2], seen[:, seen.sum(axis=0) >= 2]
    share = (seen + 0.5) / np.array([[(~y).sum() + 1], [y.sum() + 1]], np.float32)
    weights = np.zeros(LETTERS ** 4, np.float32)
    weights[often] = share[1] * np.log(share[1] / share[0])

    def word_at(codes, start):
        word = codes[start:start + np.argmin(codes[start:] > 0)]
        return np.concatenate(([0], word, np.zeros(6))).astype(np.uint8)

    for _ in range(3):
        words, labels = [], []
        for codes, label in zip(coded, y):
            starts, margins = word_margins(codes, weights)
            if len(starts):
                picked = [int(np.argmax(margins))] + ([] if label else rng.integers(0, len(starts), 4).tolist())
                words += [word_at(codes, starts[i]) for i in picked]
                labels += [1.0 if label else -1.0] * len(picked)
        labels = np.array(labels)
        if len(set(labels.tolist())) < 2:
            return None
        marks = []
        for kind in (1, -1):
            counts = Counter(word.tobytes() for word, label in zip(words, labels) if label == kind and len(word) >= 11)
            marks += [np.frombuffer(word, np.uint8) for word, _ in counts.most_common(LANDMARKS // 2)]
        if not marks:
            return None
        similar, known, features = _kernel(words, marks)
        values, vectors = np.linalg.eigh(features.T @ features)
        kept = values > 1e-6 * values[-1]
        root = vectors[:, kept] / np.sqrt(values[kept])
        machine = _svm(np.column_stack((similar @ root, np.ones(len(words)))), labels)
        weights = np.zeros(LETTERS ** 4, np.float32)
        weights[known] = features @ (root @ machine[:-1])
    margins = np.array([word_margins(codes, weights)[1].max(initial=0.0) for codes in coded])
    scale = _svm(np.column_stack((margins, np.ones(len(margins)))), np.where(y, 1.0, -1.0), penalty=1e-4)
    return weights, 4 * float(scale[0]), 4 * float(scale[1])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """Up to SAMPLE_TEXTS whole texts of each label, none longer than SAMPLE_CHARS, by hash of their id."""
    # Twice as many ids are drawn, as some belong to long or missing texts.
    drawn = [labels.where(F.col("toxic") == kind).select("doc_id", "toxic").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * SAMPLE_TEXTS) for kind in (0, 1)]
    ids = F.broadcast(drawn[0].unionByName(drawn[1]).withColumnRenamed("doc_id", "_labelled_id"))
    found = (docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_labelled_id"))
             .where(F.length("text") <= SAMPLE_CHARS))
    rows = [row for kind in (0, 1) for row in found.where(F.col("toxic") == kind)
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_TEXTS).select("text", "toxic").collect()]
    return [row["text"] for row in rows], [row["toxic"] for row in rows]


def toxicity(text: Column | str, model: tuple[np.ndarray, float, float] | None) -> Column:
    """Score from 0 to 1 of a text column under a fitted model."""
    if model is None:
        return F.lit(0.0)
    weights, slope, offset = model
    known = np.flatnonzero(weights)
    sparse = known.astype(np.int32), weights[known]

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        full = np.zeros(LETTERS ** 4, np.float32)
        full[sparse[0]] = sparse[1]
        for texts in batches:
            margins = np.array([worst_margin(text, full) for text in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * margins + offset, -50, 50))))

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


# Rows whose labels are kept for measuring the model.
HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2"


def fitted(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float] | None:
    """A model learnt from the labels that are not held out for measuring it."""
    return fit(*labelled_sample(docs, labels.where(f"NOT {HELD_OUT}")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict of every document."""
    docs = table(spark, root, "documents")
    model = fitted(docs, table(spark, root, "labels"))
    return (docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECTED_FROM).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    return docs.where(toxicity(docs["text"], fitted(docs, labels)) < REJECTED_FROM)
