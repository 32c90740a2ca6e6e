"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from cardlake.llm.spelling import group_spellings


def edits(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
            | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def plain(texts: list) -> list[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    alphabet = "".join(sorted(set("".join(counts))))
    near = {w: [v for v in edits(w, alphabet) if v in counts] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * n else None for (w, n), v in zip(counts.items(), best.values())}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


def test_equals_all_pairs(spark):
    rng = random.Random(11)
    base = ["aaaaa", "aaaab", "letter", "Éclair", "ÉCLAIR", "naïvely", "banana", "Strasse"] + ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(40)]
    words = []
    for _ in range(6000):
        word = rng.choice(base[:12] if rng.random() < 0.6 else base)
        if rng.random() < 0.3:
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", word[at] * 2]) + word[at + 1:]
        words.append(word)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "one,two;three" * 3, "longer1longer_longer", "word " * 60_000]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, word string, n int")
    found = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in group_spellings(docs).collect())
    expected = plain(texts)
    assert found == expected
    assert any(r[1] and r[2] != r[1] for r in expected)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0
