"""Personal data in texts: strict patterns, and further spans learnt from labelers that vote.

Candidates are found by loose patterns. Labelers for form, surrounding words and context each vote for or
against a candidate, or abstain. Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is, and a classifier of span features learns from the resulting probabilities.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.llm.encode import slices
from rollfold.session import new_run_dir, stage

KINDS = ("email", "ip", "card", "phone", "number", "address")
_STRICT_KINDS = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")  # a run that starts no match is passed over at once
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,4}(?![0-9])")
_SPELT = re.compile(r"[\w.+-]{1,64}\x20?[(\[]at[)\]]\x20?[\w-]{1,64}(?:\x20?(?:[(\[]dot[)\]]|\.)\x20?[\w-]{1,64}){1,4}", re.I)

# Words that often stand before personal data, and before other numbers.
_NEAR = re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|whatsapp|mail|email|contact|telefon|handy|anruf|courriel"
                   r"|téléphone|appelez|teléfono|móvil|correo|llame|ssn|passport|account|iban|card|visa)\b", re.I)
_OTHER = re.compile(r"\b(?:isbn|issn|doi|version|page|pages|chapter|section|figure|table|order|item|part|no|vol|seite"
                    r"|kapitel|bestellung|volume|página|capítulo|pedido|commande)\b", re.I)
_MONEY = re.compile(r"[$€£%°]")

# Bits of a candidate: what labelers and the classifier see.
STRICT, WORD_FOR, WORD_AGAINST, GLUED, MONEY, LONG, DULL, SPELT = (1 << i for i in range(8))
FEATURES = 8


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int, int]]:
    """Leftmost addresses, read outwards from each @ so that long runs of letters cost nothing."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        a = at
        while a > end and text[a - 1] in _LOCAL:
            a -= 1
        if a < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((a, 0, m.end()))
            end = m.end()
        at = text.find("@", max(end, at + 1))
    return found


def strict(text: str) -> list[tuple[int, int, int]]:
    """Email and network addresses, card numbers and international phone numbers."""
    found = _emails(text)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Strict spans and loose ones that touch none of them, each with its bits."""
    base = strict(text)
    loose = [(m.start(), 4, m.end()) for m in _NUMBER.finditer(text)
             if 7 <= sum(map(str.isdigit, m[0])) <= 15] if any(map(text.__contains__, "0123456789")) else []
    if "at)" in (low := text.lower()) or "at]" in low:
        loose += [(m.start(), 5, m.end()) for m in _SPELT.finditer(text)]
    found = [(*s, bits(text, s) | STRICT) for s in base]
    starts, reach = sorted(a for a, _, _ in base), list(accumulate((b for _, _, b in sorted(base)), max))
    for s in loose:
        before = bisect_left(starts, s[2])  # strict spans that start before this one ends
        if not before or reach[before - 1] <= s[0]:
            found.append((*s, bits(text, s)))
    return found


def bits(text: str, span: tuple[int, int, int]) -> int:
    a, kind, b = span
    before, own, after = text[max(0, a - 32):a], text[a:b], text[b:b + 1]
    digits = [c for c in own if c.isdigit()]
    return (WORD_FOR * bool(_NEAR.search(before)) | WORD_AGAINST * bool(_OTHER.search(before))
            | GLUED * (before[-1:].isalnum() or after.isalnum()) | MONEY * bool(_MONEY.search(before[-2:] + after))
            | LONG * (len(digits) >= 9) | DULL * (bool(digits) and len(set(digits)) <= 2) | SPELT * (kind in (0, 5)))


def votes(bits: int) -> tuple[int, ...]:
    """Of the form, gazetteer, context and digit labelers: 1 for personal data, 0 against, -1 abstains."""
    form = 1 if bits & (STRICT | SPELT) else 0
    word = 1 if bits & WORD_FOR and not bits & WORD_AGAINST else 0 if bits & WORD_AGAINST else -1
    context = 0 if bits & (GLUED | MONEY) else -1 if bits & STRICT else 1 if bits & WORD_FOR else -1
    digits = 0 if bits & DULL else 1 if bits & LONG else 0 if not bits & (STRICT | SPELT) else -1
    return form, word, context, digits


def reliabilities(counts: dict[int, int], rounds: int = 50):
    """Probability of personal data for each bit pattern, from the votes alone.

    Each labeler that votes has a chance of being right in either class; staying silent says nothing. The start is
    a prior belief that labelers are right more often than wrong, which also fixes which class is which.
    Both classes count as equally likely beforehand, so that common forms do not carry rare ones along.
    """
    import numpy as np

    keys = sorted(counts)
    n = np.array([counts[k] for k in keys], "f8")
    seen = np.eye(3)[np.array([votes(k) for k in keys]) + 1][:, :, 1:]  # patterns, labelers, (against, for)
    prior = np.array([[[6.0, 2]] * 4, [[2.0, 6]] * 4]) * max(1, n.sum() / 32)  # keeps its say in a large corpus
    chance = prior / prior.sum(-1, keepdims=True)
    for _ in range(rounds):
        log = np.einsum("plv,clv->pc", seen, np.log(chance))
        p = np.exp(log - log.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        chance = prior + np.einsum("p,pc,plv->clv", n, p, seen)
        chance /= chance.sum(-1, keepdims=True)
    return {k: float(q) for k, q in zip(keys, p[:, 1], strict=True)}


def fit(counts: dict[int, int]) -> list[float]:
    """Weights of a logistic classifier of the bits, the constant last, fitted to the votes' probabilities.

    Without any candidate all weights are 0 but the constant, which then rejects.
    """
    import numpy as np

    if not counts:
        return [0.0] * FEATURES + [-1.0]
    belief = reliabilities(counts)
    x = np.array([[k >> i & 1 for i in range(FEATURES)] + [1] for k in belief], "f8")
    y, n = np.array(list(belief.values())), 20 + 20 * np.log([counts[k] for k in belief])  # rare patterns count too
    w = np.zeros(FEATURES + 1)
    for _ in range(30):  # Newton steps with a small ridge, which keeps separable counts finite
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(len(w)), x.T @ (n * (p - y)) + w)
        w = w.clip(-30, 30)
    return w.tolist()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the strict spans) and spans, which adds the
    kinds ``number`` (phone and account numbers in other forms) and ``address`` (spelt-out email addresses) where
    the classifier accepts them. Needs doc_id and text; other columns are ignored. A null text counts as empty and
    has no spans; null and repeated ids keep their rows.
    """
    def scan(batches):
        import pyarrow as pa

        kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end", "bits")]))
        for batch in batches:
            for part in slices(batch):
                spans = [[dict(start=a, kind=k, end=b, bits=f) for a, k, b, f in sorted(candidates(t or ""))]
                         for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "found"])

    found = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, found array<struct<start int, kind int, end int, bits int>>"),
        new_run_dir(docs.sparkSession, "personal-data"))
    counts = found.select(F.explode("found.bits").alias("bits")).groupBy("bits").count()  # 2^8 rows at most
    *weights, constant = fit({r.bits: r["count"] for r in counts.collect()})

    def accepted(s):
        score = F.lit(constant)
        for i, w in enumerate(weights):
            score += F.shiftright(s["bits"], i).bitwiseAND(1) * F.lit(w)
        return score > 0

    def joined(spans):
        name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] < _STRICT_KINDS)
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{KINDS[k]}") for k in range(_STRICT_KINDS)),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.filter("found", lambda s: (s["kind"] < _STRICT_KINDS) | accepted(s))).alias("spans"))
