"""Find licence notices in documents by diagonal voting.

Every pair of neighbouring words of a document is joined by hash to the places
of that pair in licence templates.  Matches that run along together have the
same difference between place in the document and place in the template: their
diagonal.  A name phrase is found where one diagonal holds all its pairs.  For
longer notices, neighbouring diagonals are merged, which bridges inserted and
missing words.  The span is then verified: enough of the notice's pairs have to
stand in it in the notice's own order.
Pairs are compared as text besides their hash, so no match is due to a collision.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z lower-cased.  Documents without words, NULL ones too, have no licence and
score 0.  Rows that repeat
a document's id and text get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotolink.llm.tables import stored, table

# Licence names: wherever these words stand one after the other, the label holds.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of notices that often stand without the licence's name.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee "
    "is hereby granted": "isc",
}
# Diagonals that are merged into one span: as many words may be inserted into a notice, or missing.
SPAN_DIAGONALS = 6
MIN_COVERED = 0.6

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, SEPARATORS), lambda word: word != "")


def pairs(words_: str) -> Column:
    """Neighbouring words, joined by a space."""
    return F.when(F.size(words_) > 1, F.transform(
        F.slice(words_, F.lit(1), F.size(words_) - 1), lambda word, i: F.concat_ws(" ", word, F.get(words_, i + 1))))


def template_places(spark: SparkSession) -> DataFrame:
    """(pair, place, template, label, is_name, n_pairs) of every word pair of every template."""
    rows = []
    for template, (phrase, label) in enumerate([*NAMES.items(), *NOTICES.items()]):
        split = phrase.split()
        rows += [(f"{a} {b}", place, template, label, phrase in NAMES, len(split) - 1)
                 for place, (a, b) in enumerate(zip(split, split[1:]))]
    return spark.createDataFrame(
        rows, "t_pair string, place int, template int, label string, is_name boolean, n_pairs int")


def in_order(places: Column) -> Column:
    """The length of the longest rising sequence among some places.

    For each length so far, the smallest place that such a sequence ends with is kept.
    """
    def with_next(ends: Column, place: Column) -> Column:
        before = F.filter(ends, lambda end: end < place)
        return F.concat(before, F.array(place), F.slice(ends, F.size(before) + 2, F.size(ends)))

    return F.size(F.aggregate(places, F.array().cast("array<int>"), with_next))


def licence_spans(docs: DataFrame) -> DataFrame:
    """(row, label, is_name, first_word, covered): every accepted span. ``docs`` has row and words."""
    templates = F.broadcast(template_places(docs.sparkSession).withColumn("hash", F.xxhash64("t_pair")))
    found = (
        docs.select("row", F.posexplode(pairs("words")).alias("at", "pair")).withColumn("hash", F.xxhash64("pair"))
        .join(templates, "hash").where("pair = t_pair")
        .withColumn("diagonal", F.col("at") - F.col("place"))
    )
    votes = (found.groupBy("row", "template", "label", "is_name", "n_pairs", "diagonal")
             .agg(F.collect_set("place").alias("places")))  # at most the template's length
    votes = stored(votes, "licence-votes")  # names and notices both read them
    names = votes.where("is_name AND size(places) = n_pairs").select(
        "row", "label", "is_name", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("covered"))
    # Only documents that hold enough pairs of a notice anywhere are looked at closer.
    whole = Window.partitionBy("row", "template")
    span = whole.orderBy("diagonal").rangeBetween(0, SPAN_DIAGONALS)
    matches = F.transform("places", lambda place: F.struct((F.col("diagonal") + place).alias("at"), (-place).alias("before")))
    bands = (
        votes.where("NOT is_name").withColumn("anywhere", F.sum(F.size("places")).over(whole))
        .where(F.col("anywhere") >= MIN_COVERED * F.col("n_pairs"))
        # At most the template's length for each diagonal of the span.
        .withColumn("matches", F.array_sort(F.flatten(F.collect_list(matches).over(span))))
        .withColumn("covered", in_order(F.transform("matches", lambda match: -match["before"])) / F.col("n_pairs"))
        .where(F.col("covered") >= MIN_COVERED)
        .withColumn("first_word", F.col("matches")[0]["at"])
    )
    return names.unionByName(bands.select(*names.columns))


def scanned(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: words, places of licence names, labels and the best coverage of a template."""
    rows = docs.select("doc_id", words(F.col("text")).alias("words"), F.struct("doc_id", F.xxhash64("text")).alias("row"))
    name = F.col("is_name")

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    spans = licence_spans(rows)
    per_row = spans.groupBy("row").agg(
        F.count_if(name).alias("n_base"), F.min(F.when(name, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(name, F.col("first_word"))).cast("long").alias("last_word"),
        labels(name).alias("base_labels"), labels(F.lit(True)).alias("labels"), F.max("covered").alias("score"))
    return (rows.select("doc_id", "row", F.size("words").cast("long").alias("n_words")).join(per_row, "row", "left").drop("row")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and notices of every document."""
    return scanned(table(spark, root, "documents"))
