"""Exact tokenization of whole texts, one space-separated piece at a time.

A tokenizer splits a text into pre-tokens and encodes each by itself, so a text can be cut wherever no
pre-token crosses, and each distinct piece needs encoding only once per worker process. The cuts used
here are spaces and line feeds. Texts where those are not safe cuts go to the tokenizer whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import string
from collections.abc import Callable, Iterable, Sequence

# In a longer run, or one that ends the text, several white-space characters are one pre-token.
_JOINED_SPACE = re.compile(r"\s\s(?:\s|\Z)")
# Only a text with two of these in a row, or with one of the others, can have such a run.
_SPACES = bytes.maketrans(b"\t\n\v\f\r\x1c\x1d\x1e\x1f", b" " * 9)
_WIDE_SPACES = b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80"
# No pre-token holds both a letter and one of these, so "word," is "word" and ",".
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LETTERS = frozenset(string.ascii_letters.encode())
# Bytes that UTF-8 never holds: between pieces, and before a text to encode as it stands.
_CUT, WHOLE = b"\xff", b"\xfe"
# Longer pieces are encoded afresh each time, so the memory of the table of known pieces is bounded.
_LONGEST_KNOWN = 64
MAX_KNOWN = 1_000_000
# New words given to the tokenizer as one text.
_JOINED_WORDS = 1000


def _spaces(config: dict) -> str | None:
    """What a piece after a space starts with: the space, nothing if spaces are dropped, None if cuts are unsafe."""
    pre, norm = config.get("pre_tokenizer") or {}, config.get("normalizer")
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and not norm:
        return " "
    steps = pre.get("pretokenizers", [])
    first = steps[0] if steps else {}
    words = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"  # no alternative matches white space
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") \
            and first["pattern"].get("Regex") == words:
        return ""
    return None


class Known(dict):
    """What ``work_out`` gives for texts, kept once asked for; when full, only texts met again since are carried on.

    Longer texts than ``longest`` are worked out each time, so memory is bounded.
    """

    def __init__(self, most: int, longest: int = _LONGEST_KNOWN, work_out: Callable[[str], object] | None = None):
        super().__init__()
        self.most, self.longest, self.work_out, self.older = most, longest, work_out, {}

    def __missing__(self, text: str):
        found = self.older.pop(text, None)
        if found is None:
            found = self.work_out(text)
        if len(text) <= self.longest:
            self.keep(text, found)
        return found

    def keep(self, text: str, found) -> None:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[text] = found


class PieceTable:
    """Values derived from the token ids of pieces, such as their bytes or their number.

    ``value`` turns the ids of a piece, an array, into what is kept, such that values add up; ``known`` may start with
    proven values. A key is the UTF-8 of a piece that follows a space, of a piece that starts with its line feed, or
    ``WHOLE`` and then a text to encode as it stands.
    """

    def __init__(self, path: str, value: Callable[[Sequence[int]], object], known: dict[bytes, object] | None = None):
        import numpy as np

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = id_type(path)
        self.added = [t["content"].encode() for t in config.get("added_tokens", [])]
        self.lead = _spaces(config)
        self.value = value
        self.proven = known or {}
        self.known, self.older = dict(self.proven), {}
        # Tells for each id whether its token starts at the space before a word or, if spaces are dropped, ends a word.
        last = config["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.edge[[i for t, i in vocabulary.items() if (t[:1] == "\u0120" if self.lead else last and t.endswith(last))]] = True

    def cut(self, text: str) -> bytes:
        """The keys of a text, with ``_CUT`` between them."""
        data = text.encode()
        if self.lead is None or any(a in data for a in self.added) or (self.lead and self._joined_space(text, data)):
            return WHOLE + data
        return WHOLE + data.replace(b"\n", _CUT + b"\n" if self.lead else _CUT).replace(b" ", _CUT)

    @staticmethod
    def _joined_space(text: str, data: bytes) -> bool:
        possible = b"  " in data.translate(_SPACES) or not text.isascii() and any(s in data for s in _WIDE_SPACES)
        return possible and _JOINED_SPACE.search(text) is not None

    def text(self, key: bytes) -> str:
        return key[1:].decode() if key[:1] == WHOLE else key.decode() if key[:1] == b"\n" else self.lead + key.decode()

    def look_up(self, texts: Iterable[str]):
        """The values of all distinct pieces, which of them each piece has, and where the pieces of each text start and end."""
        import pyarrow as pa
        import pyarrow.compute as pc

        parts = pc.split_pattern(pa.array(map(self.cut, texts), pa.large_binary()), _CUT)
        pieces = parts.flatten().dictionary_encode()
        return self.values(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pieces.indices.to_numpy(), parts.offsets.to_numpy()

    def values(self, keys: list[bytes]) -> list:
        """The value of each key; keys must differ."""
        if len(self.known) - len(self.proven) > MAX_KNOWN // 2:  # only pieces met again since are carried on
            self.known, self.older = dict(self.proven), self.known
        new = set(keys).difference(self.known)
        self._recall(new)
        marked = [(k, w, WHOLE + k[len(w):]) for k in new
                  if k[:1] != WHOLE and len(w := k.rstrip(_MARKS)) != len(k) and w and w[-1] in _LETTERS]
        new.difference_update([k for k, _, _ in marked])
        bases = {x for _, w, m in marked for x in (w, m)}.difference(self.known, new)
        self._recall(bases)
        new |= bases
        self._encode(new)
        self.known.update([(k, self.known[w] + self.known[m]) for k, w, m in marked])
        out = list(map(self.known.__getitem__, keys))
        for k in [k for k in new if len(k) > _LONGEST_KNOWN] + [k for k, _, _ in marked if len(k) > _LONGEST_KNOWN]:
            del self.known[k]
        return out

    def _recall(self, keys: set[bytes]) -> None:
        """Take over what was known before the table was last emptied."""
        again = [k for k in keys if k in self.older]
        self.known.update(zip(again, map(self.older.pop, again)))
        keys.difference_update(again)

    def _encode(self, keys: Iterable[bytes]) -> None:
        import numpy as np

        words, others = [], []
        for k in keys:
            (words if self.lead is not None and k[:1] != WHOLE and k.decode().isalpha() else others).append(k)
        for i in range(0, len(words), _JOINED_WORDS):
            some = words[i:i + _JOINED_WORDS]
            text = b" " + b" ".join(some)
            ids = np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, self.kind)
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) == len(some):  # every word has an edge at least, so these are the words' own
                cuts = [*edges.tolist(), len(ids)] if self.lead else [0, *(edges + 1).tolist()]
                self.known.update(zip(some, [self.value(ids[a:b]) for a, b in itertools.pairwise(cuts)]))
            else:  # the tokenizer takes some letter for something else, which splits its word
                others += some
        found = self.tokenizer.encode_batch_fast(list(map(self.text, others)), add_special_tokens=False)
        self.known.update((k, self.value(np.array(e.ids, self.kind))) for k, e in zip(others, found, strict=True))


def id_type(path: str) -> str:
    """The smallest little-endian integer type that holds every id of the tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"


@functools.lru_cache(maxsize=2)
def _id_table(path: str, kind: str) -> PieceTable:
    return PieceTable(path, lambda ids: ids.astype(kind, copy=False).tobytes())


def encode(path: str, kind: str, texts: Sequence[str | None]) -> list[bytes]:
    """The ids of each text as packed integers of type ``kind``; null counts as empty."""
    import numpy as np
    import pyarrow as pa

    values, which, ends = _id_table(path, kind).look_up(t or "" for t in texts)
    ids = pa.array(values, pa.large_binary()).take(pa.array(which))
    _, places, data = ids.buffers()
    places = np.frombuffer(places, "i8")[ends].tolist()
    data = memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in itertools.pairwise(places)]


def slices(batch, texts: int = 128):
    """Parts of an Arrow batch small enough to hold a few copies of in memory."""
    for i in range(0, batch.num_rows, texts):
        yield batch.slice(i, texts)


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column has it; case does not count."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
