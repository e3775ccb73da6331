"""How the sources of each language differ in the words they use.

Every source has a smoothed share for each word that its language uses in enough
documents.  Two shares p and q differ by (p - q)^2 / (p + q).  The sum over all
words tells how far two sources lie apart.  The words that a source uses more than
its language does, with the largest differences, tell what sets it apart.

A word ranks no higher than another one that the source uses at least as often and
the language at most as often, and that comes first in the alphabet: that one
dominates it.  Each partition therefore passes on only words that fewer than k
others dominate, its skyband, and only what is left after merging them is ranked.

Shares are whole numbers of billionths and all results are exact.  Words are runs of
letters A-Z, lower-cased, and of all non-ASCII characters.  NULL texts, languages
and sources are read as empty; repeated rows count each time.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotolink.llm.tables import stored, table
from rotolink.llm.word_windows import slices, words

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_UNIT = 1_000_000_000
SMOOTHING = 2
# Counts that a task holds before it passes them on.
HELD_COUNTS = 2_000_000

GROUP = ["lang", "source"]
# Lower-cases A-Z and makes blanks of all other ASCII characters but a-z.
LETTERS = np.array([b if b > 127 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], "u1")
COUNTS = "lang string, term string, sources array<string>, uses array<long>, lang_n long, documents long"


def _uses(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, documents) of some documents."""
    batch = batch.sort_by([(c, "ascending") for c in GROUP])
    lang, source = (batch[c].dictionary_encode() for c in GROUP)
    found = words(batch["text"], LETTERS)
    hashes, row = found.hashes(), np.repeat(np.arange(len(batch)), found.counts)
    group = (np.asarray(lang.indices).astype("i8") * (len(source.dictionary) + 1) + np.asarray(source.indices))[row]
    # Documents are in order of their group, so equal words come by group and then by document.
    order = np.argsort(hashes, kind="stable")
    hashes, group, row = hashes[order], group[order], row[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1])
    first = np.flatnonzero(new)
    new[1:] |= row[1:] != row[:-1]
    documents = np.add.reduceat(new.astype("i8"), first) if len(first) else first
    starts, ends = found.starts[order[first]], found.ends[order[first]]
    data = found.data.tobytes()
    terms = pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
    at = pa.array(row[first])
    return pa.table({"lang": batch["lang"].take(at), "source": batch["source"].take(at), "term": terms,
                     "n": np.diff(first, append=len(order)), "documents": documents})


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of each language, with its uses in every source."""
    held: list[pa.Table] = []

    def summed() -> pa.Table:
        sums = pa.concat_tables(held).group_by([*GROUP, "term"], use_threads=False).aggregate([("n", "sum"), ("documents", "sum")])
        return sums.rename_columns([*GROUP, "term", "n", "documents"])

    def rows() -> Iterator[pa.RecordBatch]:
        out = held[0].group_by(["lang", "term"], use_threads=False).aggregate(
            [("source", "list"), ("n", "list"), ("n", "sum"), ("documents", "sum")])
        out = out.rename_columns(["lang", "term", "sources", "uses", "lang_n", "documents"])
        yield from out.set_column(1, "term", out["term"].cast(pa.string())).to_batches(max_chunksize=50_000)

    new = 0
    for batch in slices(batches):
        held.append(_uses(batch))
        new += len(held[-1])
        if new > HELD_COUNTS:
            held = [summed()]
            new = 0
            if len(held[0]) > HELD_COUNTS:
                yield from rows()
                held = []
    if held:
        held = [summed()]
        yield from rows()


def share(count: Column, total: Column, terms: Column) -> Column:
    """Billionths of a total that a word has, rounded down, plus one; every word is taken to be used ``SMOOTHING`` times more.

    The division goes three digits at a time, so it is exact for totals up to 9 * 10 ** 15.
    """
    left, whole, out = count + SMOOTHING, F.nullif(total + SMOOTHING * terms, F.lit(0).cast("long")), F.lit(1).cast("long")
    for unit in (SHARE_UNIT // 1000, SHARE_UNIT // 1_000_000, 1):
        out = out + F.call_function("div", left * 1000, whole) * unit
        left = (left * 1000) % whole
    return out


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


class Band:
    """The rows of one group so far that fewer than k others dominate."""

    def __init__(self, k: int):
        self.k, self.members = k, []

    def add(self, in_language: list[int], terms: list[str]) -> list[int]:
        """Which of the next rows belong to the band. Rows come by uses, then uses in the language, then word."""
        # First by the words' first eight bytes, against all members at once; few rows are left for the exact comparison.
        n, start = np.array(in_language), starts_of(terms)
        member_n = np.array([n for n, _ in self.members], "i8")
        member_start = starts_of([term for _, term in self.members])
        above = ((member_n <= n[:, None]) & (member_start < start[:, None])).sum(axis=1)
        kept = []
        for i in np.flatnonzero(above < self.k).tolist():
            above_i = 0
            for other_n, other in self.members:
                if other_n > in_language[i] or above_i == self.k:
                    break
                above_i += other < terms[i]
            if above_i < self.k:
                insort(self.members, (in_language[i], terms[i]))
                kept.append(i)
        return kept


def starts_of(terms: list[str]) -> np.ndarray:
    """The first eight bytes of each word as a number in the same order."""
    return np.array([term.encode()[:8] for term in terms], "S8").view(">u8").astype("u8")


def _skyband(k: int, rows_at_once: int = 500):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, band = None, Band(k)
        for batch in batches:
            codes = [np.asarray(batch[c].dictionary_encode().indices) for c in GROUP]
            new = np.flatnonzero((np.diff(codes[0]) != 0) | (np.diff(codes[1]) != 0)) + 1
            terms, in_language, kept = batch["term"].to_pylist(), batch["lang_n"].to_pylist(), []
            for start, end in pairwise(sorted({*range(0, len(terms), rows_at_once), *new.tolist(), len(terms)})):
                name = [batch[c][start].as_py() for c in GROUP]
                if name != group:
                    group, band = name, Band(k)
                kept += [start + i for i in band.add(in_language[start:end], terms[start:end])]
            yield batch.take(pa.array(kept, pa.int64()))
    return run


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """The rows (lang, source, term, n, lang_n, ...) of each partition that can be among the first k of their group."""
    order = [*GROUP, F.desc("n"), "lang_n", "term"]
    return terms.sortWithinPartitions(*order).mapInArrow(_skyband(k), terms.schema)


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference of every two sources of a language.

    Words that neither source uses, or only one of them, are summed up by how often they are used; only words that both
    use are joined.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select([F.col(c).alias(c if c in ("lang", "term") else f"{name}_{c}") for c in df.columns])

    def unused(name: str) -> Column:
        return F.col(f"{name}_unused")

    both_unused = difference(unused("a"), unused("b"))
    used = terms.select("lang", "source", "term", "p", "unused")
    shared = (
        side(used, "a").join(side(used, "b"), ["lang", "term"]).where("a_source < b_source")
        .groupBy("lang", "a_source", "b_source").agg(F.sum(
            difference(F.col("a_p"), F.col("b_p")) - difference(F.col("a_p"), unused("b"))
            - difference(unused("a"), F.col("b_p")) + both_unused).alias("value")))
    alike = terms.groupBy("lang", "source", "p", "unused").agg(F.count("*").alias("alike"))
    alone = (
        side(alike, "a").join(side(groups.select("lang", "source", "unused"), "b"), "lang").where("a_source != b_source")
        .groupBy("lang", F.least("a_source", "b_source").alias("a_source"), F.greatest("a_source", "b_source").alias("b_source"))
        .agg(F.sum(F.col("a_alike") * (difference(F.col("a_p"), unused("b")) - both_unused)).alias("value")))
    rest = (side(groups.select("lang", "source", "unused", "terms"), "a").join(side(groups.select("lang", "source", "unused"), "b"), "lang")
            .where("a_source < b_source")
            .select("lang", "a_source", "b_source", F.coalesce(F.col("a_terms") * both_unused, F.lit(0)).alias("value")))
    total = (shared.unionByName(alone).unionByName(rest).groupBy("lang", "a_source", "b_source").agg(F.sum("value").alias("value")))
    return total.select("lang", "value", F.explode(F.array(
        F.struct(F.col("a_source").alias("source"), F.col("b_source").alias("item")),
        F.struct(F.col("b_source").alias("source"), F.col("a_source").alias("item")))).alias("of")).select(
            "lang", "of.source", "of.item", "value")


def divergences(docs: DataFrame, top: int = TOP_TERMS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has every other source of the language, part ``term`` the ``top`` words that set the source apart.
    ``docs`` has text, lang and source.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_term = Window.partitionBy("lang", "term")
    counted = (
        texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_term_counts, COUNTS)
        .select("*", F.sum("documents").over(by_term).alias("lang_documents"), F.sum("lang_n").over(by_term).alias("all_n"))
        .where(F.col("lang_documents") >= min_documents)
        .select("lang", "term", F.col("all_n").alias("lang_n"), F.explode(F.arrays_zip("sources", "uses")).alias("of"))
        .groupBy("lang", "term", "lang_n", F.col("of.sources").alias("source")).agg(F.sum("of.uses").alias("n")))
    counted = stored(counted, "term-counts")

    langs = (counted.select("lang", "term", "lang_n").distinct()
             .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")))
    groups = (texts.select(*GROUP).distinct().join(counted.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
              .join(langs, "lang", "left").fillna(0))
    groups = stored(groups.withColumn("unused", share(F.lit(0), F.col("total"), F.col("terms"))), "sources")

    terms = stored(counted.join(groups, GROUP).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms"))), "term-shares")
    pairs = _pairs(terms, groups)
    above = (terms.withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where("p > q")
             .select(*GROUP, "term", "n", "lang_n", "p", "q"))
    merged = skyband(skyband(above, top).repartition(*GROUP), top)
    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    own = merged.select(*GROUP, F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))

    def part(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*GROUP, F.lit(name).alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))

    return part(pairs, "pair").unionByName(part(own, "term").where(F.col("rank") <= top))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of the documents differ from each other and from their language."""
    return divergences(table(spark, root, "documents"))
