"""Group spelling variants: words of a corpus that differ from a far more frequent word by one character.

A near word holds one half of the searched word unchanged and has its single error in the other.
So the search matches one half exactly and extends the match across the other half, where it may
spend one error; then it does the same from the other end.

Words that can match share their outer characters, so the vocabulary is dealt by the first ones for the
one direction and by the last ones for the other.  Every task holds its words as one delimited text in a full-text
index of sorted suffixes.  A partial match is an interval of suffix ranks; reading
one more character narrows it by two rank counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmine.llm.word_columns import small_letters
from tabmine.plans.store import materialize

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a near word that is so many times as frequent.
TIMES = 10
#: Words that one task indexes, and characters of searched words that it extends at a time.
BLOCK_WORDS = 100_000
_STEP = 200_000


class WordIndex:
    """Distinct words as one text with delimiters, searched through the ranks of its sorted rotations.

    Words are read from their first character on: the text holds them reversed, so each step puts the next
    character in front of what was matched.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(f"\0{word[::-1]}" for word in words).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)
        self.size, self.words = len(codes), len(words)
        ranks, width = codes.astype(np.int64), 1
        while True:
            # Order by twice as many characters as before, until all rotations differ.
            pairs = ranks * self.size + np.roll(ranks, -width)
            order = np.argsort(pairs, kind="stable")
            ranks[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) > 0)
            if ranks[order[-1]] == self.size - 1:
                break
            width *= 2
        #: The character before each rotation, and all of them in order as character * size + rank.
        self.before = codes[order - 1].astype(np.int64)
        self.places = np.sort(self.before * self.size + np.arange(self.size))
        self.word = np.cumsum(codes == 0)[order] - 1

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of the words, one row each, 0 (the delimiter) behind their ends; and their lengths."""
        length = np.array([len(word) for word in words], np.int64)
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        rows = np.zeros((len(words), length.max() + 2), np.int64)
        code = np.searchsorted(self.letters, text)
        known = self.letters[np.minimum(code, len(self.letters) - 1)] == text
        rows[np.arange(rows.shape[1]) < length[:, None]] = np.where(known, code, len(self.letters))
        return rows, length

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow intervals of ranks to the matches that go on with ``letter``."""
        return tuple(np.searchsorted(self.places, letter * self.size + at) for at in (low, high))

    def onward(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every character, delimiters left out, that some match of an interval goes on with: ``interval, letter``."""
        letters = len(self.letters)
        few = high - low < letters
        width = np.where(few, high - low, 0)
        interval = np.repeat(np.arange(len(low)), width)
        rank = np.repeat(low - np.cumsum(width) + width, width) + np.arange(len(interval))
        listed = np.unique(interval * letters + self.before[rank])
        tried = (np.flatnonzero(~few)[:, None] * letters + np.arange(letters)).ravel()
        both = np.concatenate([listed, tried])
        both = both[both % letters > 0]
        return both // letters, both % letters

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexed words that keep the first ``exact`` characters and have one error behind them.

        Pairs of places in ``words`` and in the index, each once.  A character that is added to or
        missing from a run of equal ones counts as the run's last, so there is one way to every match.
        """
        rows, length = self.codes(words)
        who = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.words)
        at = np.zeros(len(words), np.int64)
        spent = []
        while len(who):
            letter = rows[who, at]
            free = at >= exact[who]
            state = np.flatnonzero(free)
            if len(state):
                via, other = self.onward(low[state], high[state])
                via = state[via]
                via, other = via[other != letter[via]], other[other != letter[via]]
                near = self.extend(low[via], high[via], other)
                spent.append((who[via], at[via], *near))
                inside = letter[via] > 0
                spent.append((who[via][inside], at[via][inside] + 1, near[0][inside], near[1][inside]))
                missing = state[(letter[state] > 0) & (rows[who[state], at[state] + 1] != letter[state])]
                spent.append((who[missing], at[missing] + 1, low[missing], high[missing]))
            low, high = self.extend(low, high, letter)
            going = (high > low) & (at < length[who])
            who, at, low, high = who[going], at[going] + 1, low[going], high[going]
        if not spent:
            return who, who
        who, at, low, high = (np.concatenate(column) for column in zip(*spent))
        found = []
        while len(who):
            going = high > low
            who, at, low, high = who[going], at[going], low[going], high[going]
            low, high = self.extend(low, high, rows[who, at])
            whole = (at == length[who]) & (high > low)
            found.append((who[whole], self.word[low[whole]]))
            going = at < length[who]
            who, at, low, high = who[going], at[going] + 1, low[going], high[going]
        return tuple(np.concatenate(column) for column in zip(*found))


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Every run of Latin letters with at least ``min_length`` of them, A-Z as a-z: ``key, word``.  Null texts have none."""
    word = F.col("word")
    return (docs.select(key, F.explode(F.split(text, "[^A-Za-z\u00C0-\u00FF]+")).alias("word"))
            .where(F.length("word") >= min_length)
            .withColumn("word", F.when(word.rlike("[A-Z]"), small_letters(word)).otherwise(word)))


def _near(counts: DataFrame, backwards: bool, block_words: int) -> DataFrame:
    """Near words with their error in the second half of the searched word (``backwards``: in the first)."""
    spark = counts.sparkSession
    outer = F.expr(f"{'right' if backwards else 'left'}(word, {MIN_LENGTH // 2})")
    keyed = counts.select("word", "n", outer.alias("outer"))
    # The words of a crowded key are dealt to several tasks, and each of them is searched in all of these.
    crowded = keyed.groupBy("outer").count().where(F.col("count") > block_words)
    parts = F.coalesce(F.ceil(F.col("count") / block_words).cast("int"), F.lit(1))
    dealt = (keyed.join(crowded, "outer", "left")
             .select("word", "n", "outer", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .select("word", "n", "outer", "part", (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("indexed")))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), counts.count() // block_words + 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), schema).to_pandas().sort_values("word")
        held = rows[rows["indexed"]]
        if held.empty:
            return
        names, frequency = held["word"].to_numpy(), held["n"].to_numpy()
        index = WordIndex([word[::-1] for word in names] if backwards else list(names))
        asked = np.array(sorted(set(rows["word"]), key=len), object)
        length = np.array([len(word) for word in asked])
        start = 0
        while start < len(asked):
            # Words of like length, so that their characters fill a table.
            words = asked[start:start + max(1, _STEP // length[min(start + _STEP // length[start], len(asked)) - 1])]
            start += len(words)
            halves = np.array([len(word) // 2 for word in words])
            if backwards:
                who, near = index.one_error([w[::-1] for w in words], np.array([len(w) for w in words]) - halves)
                # Matches that keep the first half as well are found in the other direction.
                new = [not names[b].startswith(words[a][:halves[a]]) for a, b in zip(who, near)]
                who, near = who[np.array(new, bool)], near[np.array(new, bool)]
            else:
                who, near = index.one_error(list(words), halves)
            order = np.lexsort((near, -frequency[near], who))
            who, near = who[order], near[order]
            first = np.flatnonzero(np.diff(who, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[who[first]], pa.string()), pa.array(np.diff(first, append=len(who)), pa.int64()),
                 pa.array(names[near[first]], pa.string()), pa.array(frequency[near[first]], pa.int64())],
                ["word", "n_near", "near", "near_n"])

    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("indexed", pa.bool_())])
    return (dealt.repartition(tasks, "outer", "part").select("word", "n", "indexed")
            .mapInArrow(search, "word string, n_near long, near string, near_n long"))


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      times: int = TIMES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Group the spellings of a table of word occurrences.

    Words with at least ``min_length`` characters (7 or more) and ``min_count`` occurrences count.  Two are near if exactly one
    character is added, missing or replaced.  One row per distinct word: ``word``; ``form``, the
    most frequent near word (equal ones: the first in code-point order) if it is at least ``times`` as frequent, else null;
    ``root``, where the forms lead to in the end, or the word itself; ``n``, its occurrences; ``n_near``, its near words;
    ``form_n``, the form's occurrences or null.  Null and short words are left out, and an empty table gives no row.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_LENGTH}")
    spark = words.sparkSession
    counts = materialize(spark, words.select(F.col(word).alias("word")).where(F.length("word") >= min_length)
                         .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    near = _near(counts, False, block_words).unionByName(_near(counts, True, block_words))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.order") >= times * F.col("n"), F.col("best.near"))
    found = materialize(spark, counts.join(near, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form.isNotNull(), -F.col("best.order")).alias("form_n")), "word-forms")

    # Each step doubles how far the roots have been followed; forms grow in frequency, so there are no circles.
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(spark, roots, "word-roots")
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = roots.join(beyond, "root")
        if further.limit(1).count() == 0:
            break
        roots = roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
