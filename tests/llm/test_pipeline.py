"""The corpus pipeline: what its stages keep, and the training sequences that come out."""

from __future__ import annotations

import os
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cardlake import storage


def test_stored_sequences_hold_the_documents(spark, data_root, monkeypatch):
    stored = {}
    keep = storage.materialize
    monkeypatch.setattr(storage, "materialize", lambda df, name: stored.setdefault(name, keep(df, name)) if name.startswith("corpus-") else keep(df, name))
    rows = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.01")).collect()
    texts = {r.doc_id: r.text for r in stored["corpus-secrets"].collect()}
    assert 300 < len(texts) < 1000 and set(texts) == {r.doc_id for r in rows}
    # Rows are stored in packed order: a sequence is the ids of its rows in a row.
    sequences = {number: list(group) for number, group in groupby(rows, lambda r: r.sequence_id)}
    assert sum(map(len, sequences.values())) == len(rows)
    for group in sequences.values():
        ends = np.cumsum([r.length for r in group])
        assert [r.offset for r in group] == [0, *ends[:-1]] and ends[-1] <= 4096
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for doc_id, text in texts.items():
        assert ids[doc_id] == library.encode(text or "", add_special_tokens=False).ids + [1]
