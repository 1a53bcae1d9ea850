"""SentencePiece encoding and decoding of whole texts, with a table of last tokens instead of merges over the text.

A merge-type encoding is valid exactly where every two neighbouring tokens are: merging the text of such a pair by
itself gives the same two tokens. So each prefix of a text has one possible last token: the vocabulary piece that ends
there and is valid after the last token of the prefix before it. The table is filled from left to right and the tokens
are read off it backwards, in time that grows with the text alone.
"""

from __future__ import annotations

import codecs
import functools
import re
import struct
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.llm.encode import Known, slices

SPACE = "▁"  # how pieces write a space
MAX_KNOWN = 400_000
# Letters, and marks that may end a word without being part of one of its pieces.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?()"


codecs.register_error("rollfold-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def marks_apart(pieces: Sequence[str]) -> bool:
    """Whether no piece holds a letter and a mark right after it."""
    return not any(re.search(f"[{LETTERS}][{MARKS}]", p) for p in pieces)


def parts(pieces: Sequence[str]) -> re.Pattern | None:
    """Matches parts of a text that no piece reaches over, from one space, line feed or mark to the next; None if some do."""
    if any(re.search(r"[^ ] |.\n|\n.", p, re.S) for p in pieces):
        return None
    word = rf" *[{LETTERS}]+(?=[{MARKS}])|" if marks_apart(pieces) else ""
    return re.compile(rf"{word} +[^ \n]*|[^ \n]+|\n")


class PieceCoder:
    """Encodes and decodes as the sentencepiece library does with a BPE model that leaves its texts as they are."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ \t½") != SPACE + "ﬁ" + SPACE + "\t½":
            raise ValueError("the model changes characters before it encodes them")
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in every]
        plain = [i for i in every if i not in special]
        self.rank = {self.pieces[i]: -model.get_score(i) for i in plain}  # lower merges first
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in every if model.is_byte(i)}
        self.unknown, self.end, self.none = model.unk_id(), model.eos_id(), len(self.pieces)
        self.led = {i for i in plain if self.pieces[i][0] == " "}
        self.control = {i for i in every if model.is_control(i)}
        self.surface = [b"" if i in self.control else " ⁇ ".encode() if i == self.unknown else
                        bytes([int(self.pieces[i][1:-1], 16)]) if i in special else self.pieces[i].encode() for i in every]
        self.matches = ahocorasick.Automaton()
        for i in plain:
            self.matches.add_word(self.pieces[i], (len(self.pieces[i]), i))
        self.matches.make_automaton()
        # No piece reaches over these places, so what lies between them can be encoded by itself.
        self.parts = parts([self.pieces[i] for i in plain]) or re.compile(r"(?s:.+)")
        self.known = Known(MAX_KNOWN, work_out=lambda part: struct.pack(f"<{len(ids := self.ids(part))}i", *ids))
        self.follows: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """The text's characters, with the pair of lowest rank merged until none is left, the first of equal ones first."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            if not ranks or (low := min(ranks)) == float("inf"):
                return parts
            at = ranks.index(low)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _test(self, pair: int) -> bool:
        """Whether a piece can come right after another, or after none; the numbers of both make up ``pair``."""
        before, piece = divmod(pair, self.none + 1)
        both = [self.pieces[i] for i in (before, piece) if i != self.none]
        self.follows[pair] = found = self.merge("".join(both)) == both
        return found

    def ids(self, text: str) -> list[int]:
        """Ids of a text that begins as it stands; a character that no piece holds is written in bytes if the model has them."""
        # The last token of each prefix; none before the text and after a character without a piece, which merges with nothing.
        none, follows, last = self.none, self.follows, [self.none] * (len(text) + 1)
        for end, (size, piece) in self.matches.iter(text):
            end += 1
            if last[end] == none:
                pair = last[end - size] * (none + 1) + piece
                good = follows.get(pair)
                if self._test(pair) if good is None else good:
                    last[end] = piece
        out, at = [], len(text)
        while at:
            piece = last[at]
            if piece != none:
                out.append(piece)
                at -= len(self.pieces[piece])
            else:
                at -= 1
                out += [self.bytes[b] for b in reversed(text[at].encode())] if self.bytes else [self.unknown]
        return out[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers, without begin and end ids; null counts as empty."""
        if not text:
            return b""
        return b"".join(map(self.known.__getitem__, self.parts.findall(" " + text.replace(SPACE, " "))))

    def decode(self, ids: Sequence[int]) -> str:
        """The text of any ids; bytes that are no character become one replacement mark each."""
        data = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if i not in self.control), None)
        text = data.decode(errors="rollfold-each-byte")
        return text[1:] if first in self.led else text


@functools.lru_cache(maxsize=2)
def _coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encode_pieces(docs: DataFrame, model: str, end: bool = True) -> DataFrame:
    """doc_id and ids of every row, with the model's end id last unless ``end`` is false.

    Needs doc_id and text; other columns are ignored. A null text counts as empty and has the end id alone. Null and
    repeated doc_ids keep a row each. Texts are encoded whole, however long.
    """
    def encode(batches):
        import numpy as np
        import pyarrow as pa

        coder = _coder(model)
        tail = np.array([coder.end] if end else [], "<i4").tobytes()
        for batch in batches:
            for part in slices(batch):
                found = [coder.encode(t) + tail for t in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *(len(f) // 4 for f in found)]).astype("i4")
                ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), ids)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and decoded text of every row; null ids count as none, and the text of no ids is empty."""
    def decode(batches):
        import pyarrow as pa

        coder = _coder(model)
        for batch in batches:
            for part in slices(batch):
                texts = [coder.decode(ids or ()) for ids in part.column("ids").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
