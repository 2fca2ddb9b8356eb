"""Licence notices in documents by diagonal voting.

Every pair of neighbouring words of every text is joined to the places of the same
pair in a set of notice templates. Each match votes for the diagonal "place in the text minus
place in the template"; a notice that stands in a text, perhaps with a few words added or
missing, gathers its votes on one diagonal or on neighbouring ones. The matches of neighbouring
diagonals then have to stand in the template's order, which scattered common words do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.word_columns import plain_words

#: (label, phrase): must stand in a text word for word.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: (label, notice): opening words of common notices; most of one must stand in a text, in order.
NOTICES = [
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
]


def _templates(spark: SparkSession, phrases: list, notices: list) -> DataFrame:
    """One row for each pair of neighbouring words of each template."""
    rows = []
    for number, (label, text) in enumerate([*phrases, *notices]):
        words = text.split()
        rows += [(number, label, number < len(phrases), len(words) - 1, i, *words[i : i + 2]) for i in range(len(words) - 1)]
    return spark.createDataFrame(
        rows, "template int, label string, exact boolean, pairs int, at int, first string, second string"
    ).withColumn("pair", F.xxhash64("first", "second"))


def _longest_chain(matches: Column) -> Column:
    """The most matches that follow one another both in the template and in the text: their
    number n, and the first and last place. ``matches`` are (at, place), in ascending order."""

    def extend(chains: Column, match: Column) -> Column:
        earlier = F.filter(chains, lambda c: (c["at"] < match["at"]) & (c["last"] < match["place"]))
        longest = F.array_max(F.transform(earlier, lambda c: F.struct(c["n"], c["first"])))
        chain = F.struct(
            (F.coalesce(longest["n"], F.lit(0)) + 1).alias("n"), F.coalesce(longest["first"], match["place"]).alias("first"),
            match["place"].alias("last"), match["at"].alias("at"),
        )
        return F.concat(chains, F.array(chain))

    none = F.array().cast("array<struct<n: int, first: int, last: int, at: int>>")
    return F.array_max(F.aggregate(matches, none, extend))


def _spans(votes: DataFrame, longest: int, coverage: float, slack: float) -> DataFrame:
    """The verified places of templates of up to ``longest`` words, of overlapping notices the best."""
    # A diagonal has a vote for each pair of the template at most, so what a window gathers is bounded.
    near = Window.partitionBy("id", "template").orderBy("diagonal").rangeBetween(0, int(slack * longest))
    # A phrase keeps to its own diagonal.
    reach = F.col("diagonal") + F.when(F.col("exact"), 0).otherwise(F.col("pairs") * slack)
    within = F.filter("near", lambda v: v["diagonal"] <= reach)
    matches = F.flatten(F.transform(within, lambda v: F.transform(v["found"], lambda at: F.struct(at.alias("at"), (at + v["diagonal"]).alias("place")))))
    enough = F.when(F.col("exact"), F.col("pairs")).otherwise(F.col("pairs") * coverage)
    chains = (
        votes.withColumn("near", F.collect_list(F.struct("diagonal", "found")).over(near))
        .withColumn("matches", F.array_sort(matches))
        .where(F.size(F.array_distinct("matches.at")) >= enough)
        .select("id", "label", "exact", "pairs", _longest_chain(F.col("matches")).alias("chain"))
        .where(F.col("chain.n") >= enough)
        .select("id", "exact", F.col("chain.first").alias("first_word"), (F.col("chain.last") + 1).alias("last_word"),
                F.struct((F.col("chain.n") / F.col("pairs")).alias("score"), "pairs", "label", "chain.first").alias("rank"))
        .distinct()
    )
    around = Window.partitionBy("id", "exact").orderBy("first_word").rangeBetween(-2 * longest, 2 * longest)
    better = F.exists("others", lambda o: (o["rank"] > F.col("rank")) & (o["first_word"] <= F.col("last_word")) & (o["last_word"] >= F.col("first_word")))
    chains = chains.withColumn("others", F.collect_list(F.struct("first_word", "last_word", "rank")).over(around))
    return chains.where(F.col("exact") | ~better).select("id", "rank.label", "exact", "first_word", "last_word", "rank.score")


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: list = PHRASES, notices: list = NOTICES,
                  coverage: float = 0.85, slack: float = 0.2) -> DataFrame:
    """Places of licence notices: id, label, exact, first_word, last_word and score.

    A phrase counts where all its words stand one after the other. A notice counts where
    at least the share ``coverage`` of its word pairs stands in its order, with no more words
    added or missing than the share ``slack`` of its length. first_word and last_word (both
    from 0) hold the matched words, and score is the share found. A notice that overlaps a
    better one is left out. Null, empty and other texts without a notice have no row, nor have
    rows with a null id. Rows that repeat an id count as one text.
    """
    templates = _templates(docs.sparkSession, phrases, notices)
    words = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), plain_words(F.col(text)).alias("words"))
    after = F.get("words", F.col("place") + 1)
    # The templates are a fixed list of a few hundred pairs.
    votes = (
        words.select("id", "words", F.posexplode("words").alias("place", "word"))
        .select("id", "place", "word", after.alias("after"), F.xxhash64("word", after).alias("pair"))
        .join(F.broadcast(templates), "pair")
        .where((F.col("word") == F.col("first")) & (F.col("after") == F.col("second")))
        .groupBy("id", "template", "label", "exact", "pairs", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("found"))
    )
    longest = max((len(text.split()) for _, text in [*phrases, *notices]), default=0)
    return _spans(votes, longest, coverage, slack).withColumnRenamed("id", doc_id)


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, one row each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def labels(which):
        return F.array_join(F.array_sort(F.collect_set(which)), ",")

    exact = F.col("exact")
    found = find_licenses(docs).groupBy("doc_id").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(exact, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"), F.max("score").alias("score"),
    )
    counts = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return counts.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
