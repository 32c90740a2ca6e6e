"""Token ids of texts under a lower-casing word vocabulary of the tokenizers library.

The vocabulary drops white space and never joins characters across it, so a
text's ids are its words' ids in a row. Words repeat a lot: their ids are kept
as bytes in a bounded cache. Texts come in blocks, so that each distinct word of
a block is looked up once and new words are worked out together: those of plain
letters, digits and marks are cut up here and merged by the library's model, many
in one call; every other word goes through the library's whole pipeline.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

END_ID = 1
LONGEST = 64  # longer words and parts are not kept: they hardly repeat, and texts without spaces are full of them
GAP = b"\xff" * 4  # stands between words; no id of a vocabulary is that large

# Spark runs a worker for each core, so the library needs no threads of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class WordIds:
    """Turns texts into little-endian unsigned 32-bit ids."""

    # The split of the vocabulary's own pattern, for lower-case characters below U+0100 without an apostrophe.
    _parts = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+| ").findall
    _plain = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]*").fullmatch

    def __init__(self, definition: bytes, most_words: int = 650_000, most_parts: int = 400_000):
        """The default cache sizes take about 250 MB; smaller caches start anew so often that common words are merged again."""
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.Split(" ", "removed")
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = {byte: letter for c in map(chr, range(0xDF, 0x100))
                   for byte, letter in zip(c.encode(), bytes_as_letters.pre_tokenize_str(c)[0][0])}
        self.letters = "".join(letters.get(byte, chr(byte)) for byte in range(256))
        self.words, self.parts = {}, {" ": GAP}
        self.most_words, self.most_parts = most_words, most_parts

    def _merge(self, parts: list[str]) -> list[bytes]:
        """The ids of each part."""
        letters = charmap_decode(" ".join(parts).encode(), "strict", self.letters)[0].split(" ")
        lines = [" ".join(letters[i:i + 100]) for i in range(0, len(letters), 100)]
        ids = np.fromiter(chain.from_iterable(
            line.ids for line in self.merger.encode_batch_fast(lines, add_special_tokens=False)), "<u4")
        ends = np.flatnonzero(self.ends_part[ids]) + 1
        if len(ends) != len(parts):  # a vocabulary that does not mark where parts end
            return [array("I", [t.id for t in self.tokenizer.model.tokenize(part)]).tobytes() for part in letters]
        raw, ends = ids.tobytes(), (4 * ends).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of words to the cache."""
        # The names of special tokens have a meaning of their own to the library.
        plain = [word for word in words if self._plain(word) and "<|" not in word]
        if plain:
            parts = self._parts(" ".join(plain).lower())
            new = set(parts).difference(self.parts)
            if len(self.parts) + len(new) > self.most_parts:
                self.parts = {" ": GAP}
                new = set(parts).difference(self.parts)
            new = list(new)
            self.parts.update(zip(new, self._merge(new)))
            self.words.update(zip(plain, b"".join(map(self.parts.__getitem__, parts)).split(GAP)))
            for part in new:
                if len(part) > LONGEST:
                    del self.parts[part]
        if len(plain) < len(words):
            for word in set(words).difference(plain):
                self.words[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text (null: none)."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.words.get, distinct))
        new = [i for i, ids in enumerate(known) if ids is None]
        if len(self.words) + len(new) > self.most_words:
            self.words = {}
        self._learn([distinct[i] for i in new])
        for i in new:
            known[i] = self.words[distinct[i]] if len(distinct[i]) <= LONGEST else self.words.pop(distinct[i])
        # Taking a word's ids for every index lays the ids of all texts out in a row.
        ids = pa.array(known, pa.large_binary()).take(words.indices)
        _, ends, raw = ids.buffers()
        edges = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        raw = memoryview(raw or b"")
        return [bytes(raw[start:end]) for start, end in zip(edges, edges[1:])]


_encoders: dict[bytes, WordIds] = {}


def word_ids(definition: bytes) -> WordIds:
    """One encoder per worker process, so that its cache serves every task there."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordIds(definition)
    return _encoders[definition]


def ship(spark: SparkSession, path: str):
    """Broadcast a vocabulary file's bytes (a few MB at most): executors need no copy of the file."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
