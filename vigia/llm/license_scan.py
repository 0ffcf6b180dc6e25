"""License scan by diagonal voting.

Every run of K words in a document that also occurs in a license template votes for the diagonal
(document position minus template position). Runs of a template copied without change share one
diagonal; an inserted or dropped word moves the rest to a neighbouring one, so neighbours are merged.
A merged span is accepted when it covers enough of the template without being stretched.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.llm.shared import bound, literal_rows, normal_words, starts
from vigia.sources.tables import read_table

#: Words in a run. No phrase may be shorter.
K = 3
#: Phrases that name a license; each place where the words stand together counts.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Sentences of license notices, found also when a few words differ, and short forms that name a license.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                 "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
             "published by the Free Software Foundation"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("lgpl", "under the LGPL"),
    ("lgpl", "under the GNU LGPL"),
    ("agpl", "GNU Affero General Public License"),
    ("agpl", "under the AGPL"),
    ("agpl", "under the GNU AGPL"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License"),
    ("gpl", "under the GNU GPL"),
    ("gpl", "under the GPL"),
    ("gpl", "under the GPLv2"),
    ("gpl", "under the GPLv3"),
    ("apache-2", "under the Apache 2.0 License"),
    ("bsd", "under the BSD license"),
    ("mpl-2", "under the Mozilla Public License, version 2.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc-by", "Creative Commons Attribution"),
    *((f"cc-by-{label}", f"Creative Commons Attribution {terms}") for label, terms in (
        ("nc", "NonCommercial"), ("nc", "Non-Commercial"), ("sa", "ShareAlike"), ("sa", "Share Alike"),
        ("nd", "NoDerivatives"), ("nd", "NoDerivs"), ("nd", "No Derivatives"), ("nd", "No Derivs"),
        ("nc-sa", "NonCommercial-ShareAlike"), ("nc-sa", "Non-Commercial Share Alike"),
        ("nc-sa", "NonCommercial Share Alike"), ("nc-sa", "Non-Commercial ShareAlike"),
        ("nc-nd", "NonCommercial-NoDerivatives"), ("nc-nd", "NonCommercial-NoDerivs"),
        ("nc-nd", "Non-Commercial No Derivatives"), ("nc-nd", "Non-Commercial NoDerivatives"),
        ("nc-nd", "Non-Commercial No Derivs"), ("nc-nd", "Non-Commercial NoDerivs"))),
    ("all-rights-reserved", "All rights reserved. No part of this publication may be reproduced, distributed or "
                            "transmitted in any form or by any means without prior written permission"),
)
#: Words that tell a license from its siblings, and the templates for which they do.
TERMS = (
    ("non ?commercial|nc", "creative commons|cc by"),
    ("share ?alike|sa", "creative commons|cc by"),
    ("no ?deriv(?:ative)?s?|nd", "creative commons|cc by"),
    ("lesser|library", "gnu"),
    ("affero", "gnu"),
)


def _terms(text: Column, where: str) -> Column:
    """The bits of those :data:`TERMS` that stand at ``where``, a pattern for what comes before them."""
    bits = [F.when(text.rlike(f"{where}(?:{term})(?: |$)"), 1 << i).otherwise(0) for i, (term, _) in enumerate(TERMS)]
    return reduce(Column.bitwiseOR, bits)


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, shift: int = 3, coverage: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License mentions of each document, one row per row of ``docs``.

    Returns the id, ``n_words``, ``places`` (sorted word positions where a phrase starts),
    ``phrase_labels``, ``labels`` (phrases and notices) and ``score``, the largest share of a template found:
    1 for a whole phrase. ``shift`` is the largest step between merged diagonals and ``coverage`` the
    share of a notice's runs that must be present. A phrase always gives its label, a notice only where the place has
    the same :data:`TERMS`, so that siblings of a license do not get its label. Null and empty texts have no words and no labels.
    """
    spark = docs.sparkSession
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    templates = literal_rows(spark, ("template", "label", "exact", "text"), rows).withColumn(
        "tw", normal_words(F.col("text")))
    plain = F.array_join("tw", " ")
    telling = reduce(Column.bitwiseOR, [F.when(plain.rlike(rf"\b(?:{family})\b"), 1 << i).otherwise(0)
                                        for i, (_, family) in enumerate(TERMS)])
    templates = templates.withColumns({"telling": telling, "terms": _terms(plain, "(?:^| )").bitwiseAND(telling)})
    runs = templates.select(
        "template", "label", "exact", "telling", "terms", (F.size("tw") - K + 1).alias("runs"),
        F.posexplode(F.transform(starts(F.size("tw") - K + 1), lambda i: F.slice("tw", i + 1, K))).alias("tpos", "run"))
    known = [r[0] for r in runs.select(F.xxhash64("run")).distinct().collect()]

    words = bound(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text_col),
                  w=normal_words(F.col(text_col)))
    places = F.filter(starts(F.size("w") - K + 1), lambda i: F.xxhash64(F.slice("w", i + 1, K)).isin(known))
    seen = words.select("id", "row", F.size("w").alias("n_words"), F.explode_outer(F.transform(
        places, lambda i: F.struct(i.alias("pos"), F.slice("w", i + 1, K).alias("run"),
                           # the run's own words and the one that follows, which may take two words
                           _terms(F.array_join(F.slice("w", i + 1, K + 2), " "), rf"^(?:[^ ]+ ){{0,{K}}}").alias("near")))).alias("at"))
    votes = seen.select("id", "row", "n_words", "at.*").join(F.broadcast(runs), "run", "left").withColumn(
        "diagonal", F.col("pos") - F.col("tpos"))
    diagonals = votes.groupBy("id", "row", "n_words", "template", "label", "exact", "telling", "terms", "runs", "diagonal").agg(
        F.count(F.lit(1)).alias("votes"), F.bit_or("near").alias("near"), F.min("pos").alias("first"), F.max("pos").alias("last"))

    order = Window.partitionBy("id", "row", "template").orderBy("diagonal", "first")
    # A template so short that all its runs must be present has no neighbouring diagonals to merge.
    whole = F.col("exact") | (F.col("runs") - 1 < coverage * F.col("runs"))
    apart = whole | (F.col("diagonal") - F.lag("diagonal").over(order) > shift)
    spans = diagonals.withColumn("cut", F.when(apart, 1).otherwise(0)).withColumn("span", F.sum("cut").over(order))
    merged = spans.groupBy("id", "row", "n_words", "template", "label", "exact", "telling", "terms", "runs", "span").agg(
        F.sum("votes").alias("votes"), F.bit_or("near").alias("near"), F.min("first").alias("first"), F.max("last").alias("last"))
    share = F.least(F.lit(1.0), F.col("votes") / F.greatest(F.col("runs"), F.col("last") - F.col("first") + 1))
    accepted = merged.withColumn("share", F.when(F.col("template").isNull(), 0.0).otherwise(share)).withColumn(
        "found", F.when(F.col("exact"), F.col("votes") == F.col("runs")).otherwise(F.col("share") >= coverage))
    phrase = F.col("found") & F.col("exact")
    named = F.col("found") & (F.col("exact") | (F.col("near").bitwiseAND(F.col("telling")) == F.col("terms")))
    return accepted.groupBy("id", "row").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list(F.when(phrase, F.col("first")))).alias("places"),
        F.sort_array(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set(F.when(named, F.col("label")))).alias("labels"),
        F.max("share").alias("score")).drop("row").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which documents name a license, where, and which one."""
    found = scan_licenses(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
