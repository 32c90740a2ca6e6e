"""Encode texts with a SentencePiece merge model by backtracking, and decode them.

A merge model joins the best-scored neighbouring pieces until none can be
joined. The result is the one row of vocabulary pieces in which every two
neighbours stay apart when the two alone are merged again. So no merge queue is
needed: take the longest piece at each place (an Aho-Corasick automaton finds
them), check it against the piece before, fall back to shorter pieces, and
remember in a bit field the places from which no row of pieces goes on.

Where no piece of the vocabulary goes on from a word's last character into the
next word's white space, each word is encoded once and its ids are reused.
"""

from __future__ import annotations

import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cardlake.llm import vocabulary_ids
from cardlake.llm.batches import map_texts, texts
from cardlake.llm.cache import BoundedCache

SPACE = "▁"
NEVER = float("-inf")


class PieceEncoder:
    """A SentencePiece merge model's vocabulary with an encoder of its own."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = range(self.library.get_piece_size())
        usable = [i for i in vocabulary if not (self.library.is_control(i) or self.library.is_unknown(i)
                                                or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in usable}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in vocabulary if self.library.is_byte(i)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        # Where the vocabulary allows it, texts are cut before the white space of each word and at line ends.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids)
        self.cut = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+" if apart else "(?s).+").findall
        self.halves, self.edges = BoundedCache(self._halves), BoundedCache(self._edges)
        self.apart, self.shorter, self.words = BoundedCache(self._apart), BoundedCache(self._shorter), BoundedCache(self._word)

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Join the best pair, the leftmost among equals, until none or ``until`` parts are left."""
        parts = list(text)
        while len(parts) > until:
            pairs = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in pairs if s is not None), default=None)
            if best is None:
                break
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the left and at the right edge while a piece is merged, and until which score.

        From the single character to the whole piece, which no further merge ends.
        """
        edges = []
        for side in (0, 1):
            part, score, edge = piece, NEVER, []
            while part:
                edge.append((part, score))
                score, part = self.scores.get(part, NEVER), self.halves[part][side]
            edges.append(edge[::-1])
        return edges[0], edges[1]

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two parts whose joining makes a piece; a character has none."""
        if len(piece) == 1:
            return "", ""
        left, right = self.merge(piece, 2)
        return left, right

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Merge two neighbours again: is there never a join across their border that comes first?"""
        left, right = self.edges[pair[0]][1], self.edges[pair[1]][0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.scores.get(a + b)
            if across is not None and across > a_ends and across >= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends >= b_ends:
                i += 1
            else:
                j += 1

    def _shorter(self, piece: str) -> str:
        """The next shorter piece with which ``piece`` begins; a lone character is always one."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids or n == 1), "")

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word as merging would leave them."""
        longest = list(word)
        for end, (back, piece) in self.automaton.iter(word):  # by end: later pieces from one start are longer
            longest[end - back] = piece
        row: list[str] = []
        at, failed, piece = 0, 0, longest[0]
        while True:
            end = at + len(piece)
            if piece and not failed >> end & 1 and (not row or self.apart[row[-1], piece]):
                row.append(piece)
                if end == len(word):
                    return row
                at, piece = end, longest[end]
            elif piece:
                piece = self.shorter[piece]
            elif row:
                failed |= 1 << at
                piece = row.pop()
                at -= len(piece)
            else:  # cannot happen in a merge vocabulary
                return self.merge(word)

    def _word(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.pieces(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids.extend(self.bytes[b] for b in piece.encode())
            else:
                ids.append(self.library.unk_id())
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, self.cut(self.library.normalize(text))))


_encoders: dict[bytes, PieceEncoder] = {}


def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so that its caches serve every task there."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row: piece ids without begin or end marks, and their text.

    A null or empty text has no ids and decodes to an empty text. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    model = vocabulary_ids.ship(docs.sparkSession, model_path)
    docs = docs.select("doc_id", "text")

    def encode(block: pa.RecordBatch) -> pa.RecordBatch:
        encoder = piece_encoder(model.value)
        ids = [np.frombuffer(encoder.encode(text), np.int32) for text in texts(block)]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        decoded = [encoder.library.decode(i.tolist()) if len(i) else "" for i in ids]
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(decoded, pa.string())],
            ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, encode, f"doc_id {id_type}, ids array<int>, decoded string")
