"""Find licence notices in texts through a positional index of their rarest words.

Every notice is a template of words with a key phrase that must stand in the
text word by word.  The words of all templates get their inverse document
frequency from the whole corpus.  A text is searched only for the rarest word
of each key phrase; the next rarest one must stand at the same relative
position, and then the whole phrase is compared.  The rest of the template
only decides how complete the notice is.

The search is one pass of SQL expressions within each row: no row is moved.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.llm.word_columns import word_list, words_at
from tabmine.sources.tables import load_table


class Notice(NamedTuple):
    """A licence label, the notice's words and the phrase in them that must be present."""

    label: str
    text: str
    key: str


#: Phrases that name a licence by themselves.
NAMES = (
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Notice("apache", "licensed under the apache license", "apache license"),
    Notice("cc-by", "licensed under cc by", "cc by"),
    Notice("mit", "released under the mit license", "mit license"),
)

#: Versions, variants and the opening words of full licence texts.
VARIANTS = (
    Notice("gpl-2.0", "gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify and or distribute this software"),
)


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all rows, of every word in the notices' key phrases."""
    wanted = sorted({w for n in notices for w in n.key.split()})
    found = F.filter(word_list(F.col(text)), lambda w: F.lower(w).isin(wanted))
    found = F.array_distinct(F.transform(found, F.lower))
    counted = dict(docs.select(F.explode(found).alias("word")).groupBy("word").count().collect())
    return {w: -math.log1p(counted.get(w, 0)) for w in wanted}


def _starts(words: Column, places: Column, notice: Notice, rarity: dict[str, float]) -> Column:
    """Where the key phrase begins: rarest word, next rarest at the right distance, then all of it."""
    key = notice.key.split()
    by_rarity = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))
    first, second = by_rarity[0], by_rarity[1] if len(key) > 1 else by_rarity[0]

    def word(at: Column) -> Column:
        return F.lower(F.when(at >= 0, F.get(words, at)))

    near = F.filter(places, lambda p: (word(p) == key[first]) & (word(p + (second - first)) == key[second]))
    return F.filter(F.transform(near, lambda p: p - first), lambda s: words_at(words, s, len(key)) == notice.key)


def _completeness(words: Column, starts: Column, notice: Notice) -> Column:
    """Largest share of the notice's words that stand in place around one of ``starts``."""
    text = notice.text.split()
    ahead = len(f" {notice.text} ".split(f" {notice.key} ")[0].split())

    def share(s: Column) -> Column:
        there = [F.coalesce(words_at(words, s + (i - ahead), 1) == w, F.lit(False)).cast("int")
                 for i, w in enumerate(text)]
        return sum(there[1:], there[0]) / len(text)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  names: tuple[Notice, ...] = NAMES, variants: tuple[Notice, ...] = VARIANTS) -> DataFrame:
    """One row per row of ``docs`` with the licences that its text names.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest
    and largest start (in words, from 0) of the places where a phrase of
    ``names`` stands; ``base_labels`` and ``labels``: distinct, sorted,
    comma-joined labels of ``names``, and of all notices; ``score``: how much of
    the most complete notice is there, 0 to 1.  Null and empty texts have no
    words and no licence.  Repeated keys are scanned row by row; other columns
    are ignored.
    """
    notices = names + variants
    rarity = word_rarity(docs, notices, text)
    rarest = sorted({min(n.key.split(), key=lambda w: (-rarity[w], n.key.split().index(w))) for n in notices})
    scanned = docs.select(F.col(key).alias("__key"), word_list(F.col(text)).alias("__words"))
    words = F.col("__words")
    at = F.transform(words, lambda w, i: F.when(F.lower(w).isin(rarest), i))
    scanned = scanned.withColumn("__places", F.array_compact(at))
    found = F.array(*[_starts(words, F.col("__places"), n, rarity) for n in notices])
    none = F.lit(None).cast("array<array<int>>")
    scanned = scanned.withColumn("__found", F.when(F.size("__places") > 0, found).otherwise(none))
    hits = [F.coalesce(F.get("__found", F.lit(i)), F.array().cast("array<int>")) for i in range(len(notices))]
    base = F.flatten(F.array(*hits[:len(names)]))

    def labels(upto: int) -> Column:
        there = [F.when(F.size(h) > 0, n.label) for h, n in zip(hits[:upto], notices)]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*there)))), ",")

    score = F.greatest(*[_completeness(words, h, n) for h, n in zip(hits, notices)])
    return scanned.select(
        F.col("__key").alias(key), F.size(words).cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels(len(names)).alias("base_labels"), labels(len(notices)).alias("labels"),
        F.when(F.size("__places") > 0, score).otherwise(F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))
