"""Licence notices in documents, found by their likeness to templates.

Texts become distinct word pairs, which a Dice coefficient compares.  Lines are
compared with the templates whose number of pairs allows a coefficient as high
as asked for: that bound turns into a join on the number of pairs, so most
lines meet no template at all.

Notices also run over several lines or stand inside a longer one.  A passage
that is like enough to a template has at least one of any third of its pairs.
So each template names its longest pairs, which other text seldom has, and
where a document has one, the passage of the template's length is compared.
This also finds whole licences, by the notice or the heading in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: Words that tell licences of one family apart, besides short numbers (versions): a notice has those of its template, no other.
TELLING = "lesser library affero noncommercial noderivatives noderivs sharealike nc nd sa either later".split()
VERSION = r"^v?[0-9](\.[0-9])?$"

GNU = {"GPL": ("General", "program", ("2", "3")), "LGPL": ("Lesser General", "library", ("2.1", "3")), "AGPL": ("Affero General", "program", ("3",))}
GNU_DATES = {"GPL-2": "June 1991", "GPL-3": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3": "29 June 2007", "AGPL-3": "19 November 2007"}
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}


def gnu_notices() -> list[tuple[str, str]]:
    """Headings and notices of the GNU licences, for one version and for later ones too."""
    out = []
    for code, (name, work, versions) in GNU.items():
        for version in versions:
            license, full = f"{code}-{version if '.' in version else version + '.0'}", f"GNU {name} Public License"
            grant = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {full} as published by the Free Software Foundation, "
            out += [
                (license, f"{full} Version {version}, {GNU_DATES[f'{code}-{version}']}"),
                (license, f"This work is licensed under the {full}, version {version}"),
                (license, f"{full}, version {version}"),
                (license, f"{grant}version {version} of the License."),
                (f"{license}-or-later", f"{grant}either version {version} of the License, or (at your option) any later version."),
            ]
    return out


def creative_commons_notices() -> list[tuple[str, str]]:
    """Notices of the Creative Commons licences, by their short and long names."""
    out = []
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(CREATIVE_COMMONS[t] for t in terms.split("-"))
        for version, place in (("4.0", "International"), ("3.0", "Unported")):
            out += [(f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}"), (f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons {name} {version} {place} License")]
    return out


#: SPDX identifier and notice of common licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *gnu_notices(),
    *creative_commons_notices(),
]


def words(text: Column) -> Column:
    """Lower-case words of letters, digits and inner dots."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{N}.]|\.(?![\p{L}\p{N}]))+", " ")), " ")


def telling_words(split: Column) -> Column:
    """The words of a notice that must be its template's too, in order; 2 and v2.0 are one version."""
    own = F.filter(split, lambda w: w.isin(TELLING) | w.rlike(VERSION))
    return F.array_sort(F.array_distinct(F.transform(own, lambda w: F.regexp_replace(w, r"^v(?=[0-9])|\.0$", ""))))


def word_pairs(split: Column) -> Column:
    """The pairs of neighbours in an array of words."""
    return F.transform(F.slice(split, 2, F.size(split)), lambda word, i: F.concat_ws(" ", F.get(split, i), word))


def with_pairs(texts: DataFrame, text: str, most: int | None = None) -> DataFrame:
    """Rows with ``pairs``, the distinct pairs of neighbouring words of a text column, and its ``telling`` words.

    The words pass through a generator, so that they are split once and not
    again for each pair.  Rows that must have over ``most`` pairs are left out
    before pairs are made: every distinct word but the last starts one.
    """
    split = texts.withColumn("words", F.explode(F.array(words(F.col(text)))))
    if most is not None:
        split = split.where(F.size(F.array_distinct("words")) <= most + 1)
    return split.withColumn("pairs", F.array_distinct(word_pairs(F.col("words")))).withColumn("telling", telling_words(F.col("words"))).drop("words")


def with_anchors(templates: DataFrame, least: float) -> DataFrame:
    """Templates with their pairs, length in words, and ``anchors`` (pair, place), of which every notice has one."""
    split = templates.select("license", F.explode(F.array(words(F.col("template")))).alias("words"))
    split = split.select("license", telling_words(F.col("words")).alias("template_telling"), F.size("words").alias("length"), F.explode(F.array(word_pairs(F.col("words")))).alias("every"))
    split = split.withColumn("template_pairs", F.array_distinct("every")).withColumn("m", F.size("template_pairs")).where("m > 0")
    longest = F.sort_array(F.transform("template_pairs", lambda p: F.struct(F.length(p).alias("chars"), p.alias("pair"))), asc=False)
    enough = F.col("m") - F.floor(least / (2 - least) * F.col("m")).cast("int") + 1
    chosen = F.transform(F.slice(longest, 1, enough), lambda p: p["pair"])
    placed = F.transform("every", lambda p, i: F.struct(p.alias("pair"), i.alias("place")))
    split = split.withColumn("chosen", chosen)
    return split.withColumn("anchors", F.filter(placed, lambda a: F.array_contains("chosen", a["pair"]))).drop("every")


def passages(docs: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """Whole texts, and passages around anchors, that are like a template: doc_id, license, whole, dice, notice, place.

    Templates are a setting; the pairs that they are found by are looked up in
    each text, and only the hits are joined with them.
    """
    longer = lambda pair: F.sort_array(F.transform(F.split(pair, " "), lambda w: F.struct(F.length(w).alias("chars"), w.alias("word"))), asc=False)[0]["word"]
    pairs = known.select(F.explode("chosen").alias("pair")).select("pair", longer(F.col("pair")).alias("word")).distinct().collect()
    split = docs.select("doc_id", "text", F.explode(F.array(words(F.col("text")))).alias("words")).where(F.arrays_overlap("words", F.array(*map(F.lit, sorted({r.word for r in pairs}))).cast("array<string>")))
    placed = F.transform(word_pairs(F.col("words")), lambda p, i: F.struct(p.alias("pair"), i.alias("place")))
    hits = split.withColumn("hit", F.explode(F.filter(placed, lambda h: h["pair"].isin(sorted({r.pair for r in pairs})))))
    anchors = known.drop("chosen").withColumn("anchor", F.explode("anchors")).drop("anchors").withColumn("pair", F.col("anchor.pair"))
    near = hits.join(F.broadcast(anchors), F.col("hit.pair") == F.col("pair"))

    start = F.col("hit.place") - F.col("anchor.place")
    cut = F.struct(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0))).alias("words"), F.lit(None).cast("string").alias("text"))
    # No text with more words than this is like the template as a whole.
    all_of_it = F.when(F.size(F.array_distinct("words")) <= F.ceil((2 - least) / least * F.col("m")) + 1, F.struct("words", "text"))
    near = near.select("doc_id", "license", "template_pairs", "template_telling", "m", start.cast("string").alias("start"), F.explode(F.array_compact(F.array(cut, all_of_it))).alias("own"))
    near = near.where(telling_words(F.col("own.words")) == F.col("template_telling"))
    near = near.withColumn("pairs", F.explode(F.array(F.array_distinct(word_pairs(F.col("own.words"))))))
    dice = 2 * F.size(F.array_intersect("pairs", "template_pairs")) / (F.size("pairs") + F.col("m"))
    notice = F.coalesce("own.text", F.array_join("own.words", " "))
    place = F.coalesce("own.text", "start")
    return near.select("doc_id", "license", F.col("own.text").isNotNull().alias("whole"), dice.alias("dice"), notice.alias("notice"), place.alias("place")).where(F.col("dice") >= least)


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """A row for each document and licence found in it, with the highest Dice coefficient and its text.

    Versions and variants (such as NonCommercial) must be those of the template.
    Of the templates that a notice is like from the same word on, the likest counts.  Lines and whole
    texts go before passages, whose text is given as lower-case words.

    Null and empty texts, and texts of one word, hold no notice.  Rows that
    repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame(TEMPLATES if templates is None else templates, "license string, template string")
    known = with_pairs(given, "template").select("license", F.col("pairs").alias("template_pairs"), F.col("telling").alias("template_telling"), F.size("pairs").alias("m"))
    bound = least / (2 - least)  # the smaller set over the larger, at least
    known = known.withColumn("n", F.explode(F.sequence(F.ceil(bound * F.col("m")), F.floor(F.col("m") / bound)).cast("array<int>")))

    longest = known.agg(F.max("n")).first()[0] or 0

    units = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("notice"))
    near = with_pairs(units, "notice", longest).withColumn("n", F.size("pairs"))
    near = near.join(F.broadcast(known), (near["n"] == known["n"]) & (near["telling"] == known["template_telling"])).drop(known["n"])
    dice = 2 * F.size(F.array_intersect("pairs", "template_pairs")) / (F.col("n") + F.col("m"))
    found = near.select("doc_id", "license", F.lit(True).alias("whole"), dice.alias("dice"), "notice", F.col("notice").alias("place")).where(F.col("dice") >= least)
    found = found.unionByName(passages(docs, with_anchors(given, least), least))
    likest = found.groupBy("doc_id", "place").agg(F.max(F.struct("dice", "whole", "license", "notice")).alias("own")).select("doc_id", "own.*")
    return likest.groupBy("doc_id", "license").agg(F.max(F.struct("whole", "dice", "notice")).alias("best")).select("doc_id", "license", "best.dice", "best.notice")
