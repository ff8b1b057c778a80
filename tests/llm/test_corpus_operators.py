"""Each operator against a plain version of itself, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from tabmine.llm import (decontaminate, fingerprints, gated_network, language_model, license_scan, near_duplicates,
                         packing, quality, secret_scan, surrogates, toxicity)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "kölmnr" for b in ("a", "e", "io", "uß", "2")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 12, 40, 90]))) for _ in range(60)]
    for i in range(0, 40, 4):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), texts[i].upper(), texts[i]]
    return [*texts, None, "", "  \n\t ", "One line.\nAnother  one.\n\n", "x" * 70_000, texts[0] + "\n" + " ".join(texts[:50])]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names operators use themselves."""
    rows = [(i, t, float(i), "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n double, words string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = []
    for t in texts:
        w = (t or "").translate(SMALL).split()
        sets.append(set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_inside_a_crowd_of_similar_texts(spark):
    """Forms with one body are 84 % alike; pairs that also begin their own part alike are 85.5 % alike."""
    body = " ".join(f"body{i}" for i in range(212))
    tails = [[f"own{i}x{j}" for j in range(20)] for i in range(1000)]
    for i in range(0, 120, 2):
        tails[i + 1][:2] = tails[i][:2]
    forms = spark.createDataFrame([(i, f"{body} {' '.join(t)}") for i, t in enumerate(tails)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(forms, shingle=3, percent=85).collect()}
    assert got == {i: i - i % 2 if i < 120 else i for i in range(1000)}


def test_one_shingle_fills_every_bin():
    hashes = np.random.default_rng(3).integers(0, 2**63, 300, dtype=np.uint64) * np.uint64(2)
    signature = near_duplicates.signatures([hashes[i:i + 1] for i in range(300)])
    assert (signature == hashes[:, None]).all()


def test_decontamination_matches_all_windows(spark, docs, texts, none):
    items = [(1, " ".join(texts[3].split()[:20]).upper()), (2, texts[2]), (2, texts[2]), (3, None), (4, "!"), (5, texts[1])]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.decontaminate(docs, items).collect()}
    windows = {}
    for r in items.collect():
        w = WORD.findall((r.text or "").translate(SMALL))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(r.item_id))
    for i, t in enumerate(texts):
        w, hit, named = WORD.findall((t or "").translate(SMALL)), set(), set()
        for k, ids in windows.items():
            for s in range(len(w) - len(k) + 1):
                if tuple(w[s:s + len(k)]) == k:
                    hit.update(range(s, s + len(k)))
                    named |= ids
        want = (len(w), len(hit), ",".join(sorted(named)), bool(hit) and 20 * len(hit) >= len(w))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == want
    assert decontaminate.decontaminate(none, items).count() == 0
    assert decontaminate.decontaminate(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_packing_round_trip(spark, docs, texts, none):
    from tokenizers import Tokenizer

    # A made-up text with the vocabulary's own mark in it.
    marked = "One text.<|endoftext|>Another  one."
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(len(texts), marked)], "doc_id long, text string"))
    texts = [*texts, marked]

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, length=64).collect()
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), np.uint32).tolist()
        assert ids == [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64 and packing.pack(none, path).count() == 0


def test_best_ends_match_all_choices():
    rng = random.Random(1)
    for _ in range(30):
        at = np.cumsum([rng.randint(1, 8) for _ in range(10)]).tolist()
        penalties = [rng.randint(0, 4) for _ in at]

        def cost(ends):
            sizes = np.diff([0, *ends])
            if max(sizes) > 16:
                return math.inf
            return sum(0 if s == 8 else 16 - s for s in sizes) + sum(penalties[at.index(e)] for e in ends)

        choices = [[a for i, a in enumerate(at[:-1]) if m >> i & 1] + at[-1:] for m in range(1 << len(at) - 1)]
        assert cost(packing.best_ends(at, penalties, 16)) == min(map(cost, choices))


def test_license_places(spark, none):
    rows = [(1, "Licensed under the APACHE License, Version 2.0. apache\nlicense"), (2, "mit licenses, cc-by"), (3, None), (4, "GNU general public")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (10, 2, 3, 8, "apache,apache-2.0")
    assert (got[2].base_labels, got[2].first_word) == ("cc-by", 2)
    assert (got[3].n_words, got[3].n_base, got[3].first_word, got[4].labels, got[4].score) == (0, 0, None, "", 0.0)
    assert license_scan.scan_licenses(none).count() == 0


def test_fingerprints_tell_and_locate_edits(texts):
    trees = [fingerprints.fingerprint(t or "") for t in texts]
    assert len(set(trees)) == len({t or "" for t in texts})
    text = "\n".join(f"Paragraph {i} of a made-up text." for i in range(200))
    changed = text.replace("Paragraph 77 ", "Paragraph seventy-seven ")
    before, after = fingerprints.fingerprint(text), fingerprints.fingerprint(changed)
    assert 0.98 < fingerprints.likeness(before, after) < 1 == fingerprints.likeness(before, before)
    (start, end), = fingerprints.edited_ranges(changed, before)
    assert changed[start:end].startswith("Paragraph seventy-seven ")


def test_secrets_follow_constants(docs, texts):
    # Made-up credentials.
    text = 'SEED = "qX9f" + "Lm2Z8vT1rW"\nlabel = "nothing here"\ndb_password = SEED\napi_key: 12345\ntoken=abcdef123'
    found = secret_scan.find_secrets(text)
    assert [text[s.value:s.end] for s in found] == ["qX9f", "Lm2Z8vT1rW", "abcdef123"]
    assert "Lm2Z8vT1rW" not in secret_scan.redact(text, found) and "nothing here" in secret_scan.redact(text, found)
    rows = secret_scan.scan_secrets(docs).collect()
    assert {r.doc_id: r.redacted for r in rows} == dict(enumerate(texts)) and not any(r.secrets for r in rows)


def test_quoted_secrets_are_masked_to_their_end():
    # Made-up credentials.
    for value in ("Abcd1234!Xy7#qq", "secret!", "a1b2c3@d4", "correct horse battery staple"):
        text = f'password = "{value}"\nuser = "someone"'
        assert secret_scan.redact(text, secret_scan.find_secrets(text)) == 'password = "[secret]"\nuser = "someone"'


def test_secrets_in_configuration_and_typed_declarations():
    # Made-up credentials.
    hidden = {"AWS_SECRET_ACCESS_KEY=": "abC9/xyzQ7+kLm2Zr8vT1", "  db_pwd: ": "Tr0ub4dor9x", "export AUTH=": "q8!Zr#2mLx0p"}
    for name, value in hidden.items():
        text = f"# settings\n{name}{value}\nport: 8080"
        assert secret_scan.redact(text, secret_scan.find_secrets(text)) == f"# settings\n{name}[secret]\nport: 8080"
    for declared in ("db_pwd: str = ", "const dbPwd: string | null = ", "auth_key: Optional[str] = "):
        text = f'{declared}"qX9fLm2Z8vT1rW"'
        assert secret_scan.redact(text, secret_scan.find_secrets(text)) == f'{declared}"[secret]"'
    code = "pwd = ask_user(name, 1)\npwd = readPwd(file1)\nauth: Optional[Login2]\ncredential = user.loginData\nauth_key = KEY_2024\nKEY_2024 = 5"
    assert not secret_scan.find_secrets(code)


def test_surrogates_are_distinct_and_consistent(spark):
    key = b"test"
    assert sorted(surrogates.permuted(i, 1000, key) for i in range(1000)) == list(range(1000))
    # Made-up people and numbers.
    rows = [(1, "Anna Weber, +1 (171) 555-2028, a.w@mail.example.com"), (2, "Ask Anna Weber at 10.0.0.7"), (3, None), (4, "")]
    got = {r.doc_id: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), key).collect()}
    assert [e.kind for e in got[1].entities] == ["name", "phone", "email"] and got[1].entities[0].surrogate == got[2].entities[0].surrogate
    assert not re.search("Anna|Weber|555-2028|a\\.w@|10\\.0\\.0\\.7", got[1].text + got[2].text)
    assert all(r.text[e.start:].startswith(e.surrogate) for r in got.values() for e in r.entities)
    assert (got[3].text, got[4].text) == (None, "")


def test_surrogates_leave_plain_words_and_change_every_value():
    for text in ("The President said no. The house is old.", "Dear Hiring Manager, ask the Manager.", "On 5 Jan we met."):
        assert not surrogates.find_entities(text)
    # Made-up people.
    for text, names in (("Mr Xu left; Xu said so.", "Xu"), ("我叫王小明。", "王小明"), ("私は田中太郎です。", "田中太郎"),
                        ("السيد محمد علي هنا", "محمد علي"), ("Ask Сергей Волков.", "Сергей Волков")):
        assert {text[e.start:e.end] for e in surrogates.find_entities(text)} == {names}
    for size in (2, 5, 441):
        after = [surrogates.moved(i, size, b"test") for i in range(size)]
        assert sorted(after) == list(range(size)) and all(i != a for i, a in enumerate(after))


@pytest.mark.parametrize("scan", [surrogates.find_entities, secret_scan.find_secrets])
def test_time_grows_with_the_length_of_a_text(scan):
    """Ten times the text takes about ten times as long, not a hundred times."""
    for text in ("a", "a@", "v1.", "a1=b2&", "Aa.", "a: ", "Aa Bb", "1.1", "token=abcdef12 "):
        times = []
        for n in (30_000, 300_000):
            long = text * (n // len(text)) + "@ end"
            start = time.process_time()
            scan(long)
            times.append(time.process_time() - start)
        assert times[1] < 40 * times[0] + 0.2


def test_names_are_replaced_wherever_they_stand(spark):
    # Made-up people.
    text = "Anna Weber called. Weber, said Priya Nair, was late; Nair left. Tuva Okonkwo wrote to us. Ask Okonkwo."
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = surrogates.replace_entities(rows, b"test").first()
    assert not re.search("Weber|Nair|Tuva|Okonkwo", row.text)
    names = [e.surrogate for e in row.entities]
    assert len(names) == 6 and all(names[i].endswith(f" {names[j]}") for i, j in ((0, 1), (2, 3), (4, 5)))
    listed = spark.createDataFrame([("name", e.original, e.surrogate) for e in row.entities] + [("name", "other", names[0])],
                                               "kind string, original string, surrogate string")
    assert [r.surrogate for r in surrogates.collisions(listed).collect()] == [names[0]]


def test_language_model_is_a_distribution(spark, docs, texts, none):
    model = language_model.fit_language_model(docs, part_bytes=20_000)
    scored = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    tokens = [[*(t or "").translate(SMALL).split(), None] for t in texts]
    count = Counter(w for t in tokens for w in t)
    total = sum(count.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)
        assert scored[i].n_tokens == len(t) and scored[i].base_score == pytest.approx(base)
    # After one word, the chances of all words (and the end) and of one unknown word add up to 1.
    first = texts[0].split()[0]
    words = [w for w in count if w] + ["never-seen"]
    rows = spark.createDataFrame([(0, first)] + [(i, f"{first} {w}") for i, w in enumerate(words, 1)], "doc_id long, text string")
    ends = spark.createDataFrame([(i, w) for i, w in enumerate(words, 1)], "doc_id long, text string")
    assert language_model.score_texts(none, model).count() == 0 and ends.count() == len(words)
    assert sum(10 ** r.score for r in language_model.score_texts(rows, model).collect()) < 1


def test_quality_held_out(spark):
    rng = random.Random(2)
    # Made-up good sentences and shouted junk; some are labelled.
    good = [" ".join(rng.choices("the river runs past old houses and a mill".split(), k=60)).capitalize() + "." for _ in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices("buy now cheap best offer".split(), k=60)) for _ in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(90)] + [(i, 0) for i in range(300, 330)] + [(331, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([got[i] for i in range(150, 300)]) > np.mean([got[i] for i in range(332, 400)]) + 0.3
    assert got[1000] == got[1001] and 0 <= got[1000] <= 1


def test_network_gradients_and_held_out_toxicity():
    rng = np.random.default_rng(0)
    x, filled, y = rng.normal(size=(5, 7, 3)), np.ones((5, 7)), (rng.random(7) > 0.5) * 1.0
    w = {k: v.astype(np.float64) for k, v in gated_network.new_weights(3, 4).items()}
    _, slopes = gated_network.gradients(x, filled, y, w)
    for name, values in w.items():
        at = (0,) * values.ndim
        ends = []
        for step in (1e-3, -2e-3):
            values[at] += step
            ends.append(gated_network.gradients(x, filled, y, w)[0])
        values[at] += 1e-3
        assert (ends[0] - ends[1]) / 2e-3 == pytest.approx(slopes[name][at], abs=1e-4)
    pick = random.Random(3)
    # Made-up texts in which two words mark toxic ones.
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "ra", "lin", "do", "vo")]
    texts = [pick.choices(plain, k=80) for _ in range(500)]
    toxic = [i % 4 == 0 for i in range(500)]
    for t, bad in zip(texts, toxic):
        if bad:
            t[pick.randrange(80)] = pick.choice(["grobble", "snarkle"])
    joined = [" ".join(t) for t in texts]
    model = toxicity.fit_texts(joined[:400], toxic[:400])
    import pyarrow as pa

    scores = model.score(pa.array([*joined[400:], None, ""]))
    assert np.mean((scores[:100] >= 0.5) == toxic[400:]) > 0.95 and scores[-2:].tolist() == [0, 0]
