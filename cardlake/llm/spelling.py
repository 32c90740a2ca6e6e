"""Group the spelling variants of a corpus's words by edits of a single letter.

Every word is written out in all its rotations, a mark at its end. What follows a
letter and then precedes it, such as ``lo$he`` for the first l of ``hello``, is the
beginning of the rotation that ends with that letter. Words that share it differ in
that letter alone, and a word that is itself such a beginning lacks the letter. So the
rotations are sorted, and the neighbours of a word are found in runs of equal beginnings.
A run holds at most one word per letter of the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.llm.batches import map_texts, texts

END = "$"
_words = re.compile("[a-zÀ-ÿ]+").findall


def count_words(docs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """(word, n) of the words of at least ``letters`` letters that occur ``times`` times or more in all texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z count as a-z. A null text has none.
    """

    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        found = Counter(_words("\n".join(texts(block)).encode().lower().decode()))
        found = {word: n for word, n in found.items() if len(word) >= letters}
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return (map_texts(docs.select("text"), count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


def rotations(words: DataFrame) -> DataFrame:
    """(start, letter, n): all rotations of every word, cut before their last letter, and uncut ones with an empty letter."""
    def around(head: int, tail: int):
        return lambda i: F.struct(F.concat(F.substr("word", i + tail), F.lit(END), F.substr("word", F.lit(1), i)).alias("start"),
                                  (F.substr("word", i + 1, F.lit(1)) if head else F.lit("")).alias("letter"))

    size = F.length("word")
    cut = F.transform(F.sequence(F.lit(0), size - 1), around(1, 2))
    whole = F.transform(F.sequence(F.lit(0), size), around(0, 1))
    return words.select("n", F.explode(F.concat(cut, whole)).alias("rotation")).select("rotation.start", "rotation.letter", "n")


def _neighbours(runs: pa.Table) -> pa.RecordBatch:
    """(word, near, other, other_n) for the members of whole runs: how many neighbours, and the most frequent if it may be a form."""
    start = runs["start"].combine_chunks()
    new = np.ones(len(start), bool)
    new[1:] = pc.not_equal(start[1:], start[:-1]).to_numpy(zero_copy_only=False)
    group = np.cumsum(new) - 1
    shared = np.flatnonzero(np.bincount(group)[group] > 1)
    start, group = start.take(pa.array(shared)), group[shared]
    n = runs["n"].combine_chunks().to_numpy()[shared]
    letter = np.array([ord(c) if c else 0 for c in runs["letter"].combine_chunks().take(pa.array(shared)).to_pylist()], np.int64)
    last = np.array([ord(s[-1]) for s in start.to_pylist()], np.int64)
    # Of a run of equal letters in a word only the first counts as left out, or one pair would be found several times.
    first_of_run = letter != last
    order = np.lexsort([letter, -n, letter == 0, group])  # within a group by frequency, then by letter; the uncut word last
    group, letter, n, first_of_run, start = group[order], letter[order], n[order], first_of_run[order], start.take(pa.array(order))
    count = int(group[-1]) + 1 if len(group) else 0
    here = np.arange(len(group))

    def firsts(rows: np.ndarray) -> np.ndarray:
        """The first of ``rows`` in each group, or -1."""
        found = np.full(count, -1)
        found[group[rows][::-1]] = rows[::-1]
        return found

    cut, whole = here[letter > 0], here[letter == 0]
    lacking = cut[first_of_run[cut]]
    sizes, longer = np.bincount(group[cut], minlength=count), np.bincount(group[lacking], minlength=count)
    best, uncut, best_longer = firsts(cut), firsts(whole), firsts(lacking)
    same = cut[sizes[group[cut]] > 1]
    other = best[group[same]]
    other = np.where(other == same, other + 1, other)
    gained, lost = lacking[uncut[group[lacking]] >= 0], whole[longer[group[whole]] > 0]
    word = np.concatenate([same, gained, lost])
    near = np.concatenate([sizes[group[same]] - 1, np.ones(len(gained), np.int64), longer[group[lost]]])
    form = np.concatenate([other, uncut[group[gained]], best_longer[group[lost]]])
    values = start.to_pylist()

    def spelled(i: int) -> str:
        tail, head = values[i].split(END)
        return head + (chr(letter[i]) if letter[i] else "") + tail

    frequent = n[form] >= 2 * n[word]
    return pa.RecordBatch.from_arrays(
        [pa.array([spelled(i) for i in word], pa.string()), pa.array(near, pa.int64()),
         pa.array([spelled(i) if f else None for i, f in zip(form, frequent)], pa.string()), pa.array(n[form], pa.int64())],
        ["word", "near", "other", "other_n"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look at the sorted rotations run by run; the last run waits for the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        start = batch.column("start")
        other = np.flatnonzero(pc.not_equal(start, start[-1]).to_numpy(zero_copy_only=False))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield _neighbours(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _neighbours(pa.Table.from_batches(waiting))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow the forms of words to the last. A form is twice as frequent as its word, so chains are short."""
    pointers = storage.materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not pointers.where("moved").isEmpty():
        onward = pointers.select(F.col("word").alias("root"), F.col("root").alias("next"))
        pointers = storage.materialize(pointers.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return pointers.select("word", "root")


def group_spellings(docs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that :func:`count_words` finds in ``text``.

    n_near counts the words that differ by one inserted, deleted or replaced letter.
    The most frequent of them is the word's form if it is at least twice as frequent
    as the word; of equally frequent ones it is the first in code-point order. ``root``
    is where the forms lead in the end, the word itself if it has none. Repeated rows
    count each time, and other columns are not read.
    """
    words = storage.materialize(count_words(docs, letters, times), "words")
    found = (rotations(words).repartition("start").sortWithinPartitions("start")
             .mapInArrow(_scan, "word string, near bigint, other string, other_n bigint"))
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.when(F.col("other").isNotNull(), F.struct(
        (-F.col("other_n")).alias("rank"), F.col("other").alias("form")))).alias("best"))
    near = storage.materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", (-F.col("best.rank")).alias("form_n")), "spelling-forms")
    return near.join(_roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
