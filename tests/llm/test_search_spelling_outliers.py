"""Lexical search, spelling variants and outlier rules against plain versions on small tables."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from tabmine.llm.lexical_search import RANKED_DOCUMENTS_SQL, benchmark_documents, lexical_search
from tabmine.llm.quality_outliers import SPREADS, quality_outliers, robust_estimates
from tabmine.llm.spelling_variants import WordIndex, letter_runs, spelling_variants

DOCS = "doc_id long, text string, item string, n long"


# Lexical search

def _plain_search(docs, items, k=10):
    """The contract's formula, document by document."""
    def words(text):
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)

    bags = [(doc, Counter(words(text))) for doc, text in docs if words(text)]
    total, df = sum(sum(bag.values()) for _, bag in bags), Counter(w for _, bag in bags for w in bag)
    found = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            score = sum(int(np.floor(1000 * np.log((2 * len(bags) + 2) / (2 * df[w] + 1))))
                        * (1_000_000_000 * bag[w] // (1000 * bag[w] + 8 * m)) for w in set(words(text)) if w in bag)
            scores += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_words", [1_000_000, 4])
def test_search_equals_plain_version(spark, block_words):
    # Copies with other keys, equal scores, capitals beyond ASCII, empty and null texts, and a long one.
    docs = [(i, "red fox runs home") for i in range(30, 5, -1)] + [
        (1, "Red, red FOX!"), (2, None), (3, ""), (4, "...  "), (5, "Élan élan fox_trot x2"),
        (40, "home " * 30_000 + "quartz"), (41, "runs home fox red"), (42, "quartz"), (43, "nothing here")]
    items = [(1, "the red fox"), (2, None), (3, ""), (4, "ÉLAN"), (5, "élan Élan trot"), (6, "quartz home home"), (7, "absent words")]
    found = lexical_search(spark.createDataFrame([(d, t, "x", 0) for d, t in docs], DOCS),
                           spark.createDataFrame([(i, t, 9) for i, t in items], "item_id long, text string, doc_id long"),
                           block_words=block_words)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _plain_search(docs, items)


def test_search_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", "x", 0)], DOCS), spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert lexical_search(none, items).collect() == []
    assert lexical_search(docs, items.limit(0)).collect() == []


def test_search_equals_sql(spark, odd_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{odd_dir}/{name}.parquet'")
    assert sorted(map(tuple, benchmark_documents(spark, odd_dir).collect())) == sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())


# Spelling variants

def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain_variants(words):
    n = {w: c for w, c in Counter(w for w in words if w).items() if c >= 2 and len(w) >= 7}
    near = {w: [v for v in n if _one_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v for w, v in best.items() if v and n[v] >= 10 * n[w]}
    found = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        found.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(found)


def _some_words(seed):
    """Made-up words over few letters, so that many are one character apart, with runs of equal letters."""
    rng = np.random.default_rng(seed)
    stems = ["".join(rng.choice(list("abé"), rng.integers(6, 10))) for _ in range(60)] + ["aaaaaaaa", "aaaaaaa", "aaaaaaaaa"]
    return [w for w in stems for _ in range(int(10 ** rng.uniform(0, 2.5)))]


@pytest.mark.parametrize("block_words", [100_000, 5])
def test_variants_equal_plain_version(spark, block_words):
    words = _some_words(block_words) + [None, "", "short", "short"] + ["chained"] * 2 + ["chaineds"] * 20 + ["chainedsx"] * 200
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), block_words=block_words)
    want = _plain_variants(words)
    assert sorted(map(tuple, found.collect())) == want
    assert ("chained", "chaineds", "chainedsx", 2, 1, 20) in want


def test_variants_of_very_long_words_and_empty_tables(spark):
    long = "ab" * 5_000
    words = spark.createDataFrame([(long,)] * 30 + [(long + "c",)] * 2, "word string")
    assert sorted(map(tuple, spelling_variants(words).collect())) == [(long, None, long, 30, 1, None), (long + "c", long, long, 2, 1, 30)]
    assert spelling_variants(words.limit(0)).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(words, min_length=3)


def test_index_finds_every_word_with_one_error_behind_the_exact_part():
    words = sorted(set(_some_words(3)))
    index = WordIndex(words)
    exact = np.array([len(w) // 2 for w in words])
    found = list(zip(*map(np.ndarray.tolist, index.one_error(words, exact))))
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if b.startswith(a[:len(a) // 2]) and _one_apart(a, b)}
    assert set(found) == want and len(found) == len(want)


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Straßenbahn STRASSENBAHN Ärgernis, 12345678 tiny"), (2, None), (None, "longword")], "doc_id long, text string")
    found = {(r.doc_id, r.word) for r in letter_runs(docs).collect()}
    assert found == {(1, "straßenbahn"), (1, "strassenbahn"), (1, "Ärgernis"), (None, "longword")}


# Outlier rules

def _plain_statistics(text):
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words, lines = re.findall(word, text), [line for line in text.split("\n") if re.search(word, line)]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = {i + d for i, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def _prose(rng, n):
    letters = list("abcdefghijklmnopqrstuvwxyz")
    return " ".join("".join(rng.choice(letters, rng.integers(2, 9))) for _ in range(n))


def test_outliers_keep_prose_and_reject_junk(spark):
    rng = np.random.default_rng(5)
    rows = [(i, _prose(rng, 80), "en" if i % 3 else None, "web" if i % 2 else "a\"b") for i in range(300)]
    junk = [(i, " ".join(f"{w}###" for w in _prose(rng, 80).split()), "en", "web") for i in range(300, 320)]
    odd = [(400, None, "en", "web"), (401, "", None, None), (402, "a b a b a b", "en", "web"), (403, "one line\none line\n\n one line", "en", "new"),
           (404, "again and again x " * 40, "en", "web"), (405, _prose(rng, 60_000), "xx", None), (None, _prose(rng, 60), "en", "web"),
           (7, rows[7][1], "en", "web")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + junk + odd], "doc_id long, text string, lang string, source string, distance double")
    found = quality_outliers(docs).collect()
    assert Counter((r.doc_id, *r[1:7]) for r in found) == Counter((d, *_plain_statistics(t)) for d, t, *_ in rows + junk + odd)
    kept = {r.doc_id for r in found if r.kept}
    assert kept == {*range(300), 405, None}


def test_outliers_of_an_empty_table(spark):
    assert quality_outliers(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []


def test_estimates_ignore_a_fifth_of_far_points(spark):
    rng = np.random.default_rng(2)
    clean = rng.multivariate_normal([1, 2, 3, 4], np.diag([.4, .1, .2, .3]) + 0.1, 4_000)
    far = rng.normal(9, 0.1, (1_000, 4))
    rows = [("g", *map(float, x)) for x in np.concatenate([clean, far])]
    found = robust_estimates(spark.createDataFrame(rows, ["group", *SPREADS])).first().asDict()
    mean = np.array([found[f"mean:{a}"] for a in SPREADS])
    root = np.array([[found.get(f"root:{a}*{b}", 0.0) for b in SPREADS] for a in SPREADS])
    assert np.abs(mean - [1, 2, 3, 4]).max() < 0.1
    assert np.abs(root @ root.T - np.cov(clean.T)).max() < 0.2
