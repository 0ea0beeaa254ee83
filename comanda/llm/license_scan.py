"""Finding licences in texts by diagonal voting, with Spark SQL functions only.

All pairs of neighbouring words of a text are hashed and joined with those of licence templates.
A match votes for the diagonal on which it lies: its place in the text less its place in
the template.  A short phrase is found where every pair of its words votes for one diagonal.
For longer notices, diagonals next to each other are merged, since a word more or less moves
the rest of a notice by one; a span with enough votes is then compared with the template by
edit distance.

Words are runs of ASCII letters and digits and of all other non-ASCII characters, in lower case.
Null text counts as empty.  Rows that repeat an id count as one text; rows without an id only
get their number of words.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus, small_side, text_or_empty
from comanda.session import materialize

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The standard notices that licences ask to be placed in a work, and their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
    "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

#: Merged diagonals lie at most this far apart.
SHIFT = 4
#: Share of a notice's pairs that must vote for a span, and least edit similarity of the span.
VOTES, SIMILARITY = 0.5, 0.75

_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NOT_WORDS), "")


def word_pairs(rows: DataFrame, *kept: str) -> DataFrame:
    """``pos, pair`` for each word of the column ``words`` and the one after it."""
    return rows.select(*kept, F.posexplode(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))).alias("pos", "pair"))


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``template, label, exact, words``, one row per template."""
    rows = [(text, label, exact) for group, exact in ((phrases, True), (notices, False)) for text, label in group.items()]
    every = F.array(*[F.struct(F.lit(n).alias("template"), *map(F.lit, row)) for n, row in enumerate(rows)])
    return spark.range(1).select(F.inline(every)).toDF("template", "body", "label", "exact").withColumn("words", words_of(F.col("body")))


def license_places(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``doc_id, label, exact, start, similarity`` for every place where a licence is named or its notice stands."""
    known = templates(docs.sparkSession, phrases, notices)
    # The last word has none after it; pairs of two short words are too common to tell notices apart.
    telling = F.col("exact") | (F.length(F.get("words", F.col("pos"))) > 3) | (F.length(F.get("words", F.col("pos") + 1)) > 3)
    wanted = word_pairs(known, "template", "exact", "words").where(F.col("pos") < F.size("words") - 1).where(telling)
    wanted = wanted.select("template", "exact", F.col("pos").alias("at"), "pair", F.count("*").over(Window.partitionBy("template")).alias("size"))

    texts = docs.where("doc_id is not null").select("doc_id", words_of(text_or_empty()).alias("words"))
    # The templates are arguments: a few hundred pairs.
    hits = word_pairs(texts, "doc_id").join(F.broadcast(wanted), "pair").distinct()
    votes = materialize(
        hits.groupBy("doc_id", "template", "exact", "size", (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("pos").alias("low"), F.max("pos").alias("high"))
    )
    labels = known.select("template", "label", F.array_join("words", " ").alias("body"))
    named = votes.where("exact and votes = size").join(F.broadcast(labels), "template")
    named = named.select("doc_id", "label", "exact", F.col("diagonal").cast("long").alias("start"), F.lit(1.0).alias("similarity"))

    line = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > SHIFT, F.lit(True))
    spans = votes.where("not exact").withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(line))
    spans = spans.groupBy("doc_id", "template", "size", "span").agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"))
    spans = materialize(spans.where(F.col("votes") >= VOTES * F.col("size")).join(F.broadcast(labels), "template"))
    found = texts.join(small_side(spans.select("doc_id", "label", "body", "low", "high")), "doc_id")
    found = found.withColumn("own", F.array_join(F.slice("words", F.col("low") + 1, F.col("high") - F.col("low") + 2), " "))
    longest = F.greatest(F.length("own"), F.length("body"))
    # A span much longer than its template is no copy, however many votes it has.
    similarity = F.when(F.length("own") <= 2 * F.length("body"), 1 - F.levenshtein("own", "body") / longest).otherwise(0.0)
    noticed = found.select("doc_id", "label", F.lit(False).alias("exact"), F.col("low").cast("long").alias("start"), similarity.alias("similarity"))
    noticed = noticed.where(F.col("similarity") >= SIMILARITY).distinct()
    # Notices of one family differ by a word: of those that begin at one place the most similar counts.
    by_place = Window.partitionBy("doc_id").orderBy("start", "label")
    apart = F.coalesce(F.col("start") - F.lag("start").over(by_place) > 2 * SHIFT, F.lit(True))
    noticed = noticed.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(by_place))
    best = F.max("similarity").over(Window.partitionBy("doc_id", "place"))
    return named.unionByName(noticed.withColumn("best", best).where("similarity = best").drop("apart", "place", "best"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    The ``base`` columns and the first and last word tell of phrases only; ``labels`` has those of
    notices too, and ``score`` is the similarity of the best place, 0 without any.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    phrase = lambda column: F.when(F.col("exact"), F.col(column))
    places = license_places(docs, phrases, notices).groupBy("doc_id").agg(
        F.count(phrase("start")).alias("n_base"),
        F.min(phrase("start")).alias("first_word"),
        F.max(phrase("start")).alias("last_word"),
        joined(phrase("label")).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    counted = docs.select("doc_id", F.size(words_of(text_or_empty())).cast("long").alias("n_words"))
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counted.join(places, "doc_id", "left").fillna(none).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(read_corpus(spark, data_dir))
