"""How scoring reads the files of a language model."""

from __future__ import annotations

import pyarrow as pa

from tabmine.llm import language_model
from tabmine.llm.hashed_words import hashed_words


def test_files_of_a_large_model_are_opened_once(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(12_000))
    model = language_model.fit_language_model(spark.createDataFrame([(text,)], "text string"), part_bytes=len(text) / 1024)
    words = next(hashed_words(pa.array([text])))
    first = language_model.score_slice(model, words)
    looked_for = []
    monkeypatch.setattr(language_model.os.path, "exists", looked_for.append)
    assert [list(c) for c in language_model.score_slice(model, words)] == [list(c) for c in first]
    assert not looked_for
