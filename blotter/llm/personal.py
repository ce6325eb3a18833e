"""Personal data in texts: fixed patterns, and a classifier trained without labels.

E-mail and IP addresses, card and phone numbers in their usual form are found by
patterns (:func:`plain_spans`) and always count. Many others are not in that form: a
card number with a wrong digit or next to another number, a phone number without its
country code, a person's name. Such spans are candidates, judged in three steps:

1. Labelers vote on each candidate, for or against, or abstain: its form, lists of
   names and number prefixes, the words before it, its surroundings.
2. Expectation maximisation estimates how reliable each labeler is, from how often
   each combination of votes occurs in all documents. Spans found by the patterns take
   part as certain cases.
3. A logistic classifier learns from the resulting probabilities. It sees the span's
   form and the words around it, not the votes, and decides.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.columns import add_from_text
from blotter.session import cut_lineage

PLAIN_KINDS = ("email", "ip", "card", "phone")
#: Kinds of the spans that the classifier adds.
ADDED_KINDS = ("account", "contact", "person")
KINDS = PLAIN_KINDS + ADDED_KINDS

#: Most candidates that the classifier learns from.
FIT_SPANS = 20_000
#: Characters around a span that labelers and classifier see.
CONTEXT = 60
FEATURES = 1 << 12

# Runs are only entered at their start, so that long ones take one pass.
_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

_ACCOUNT = re.compile(r"(?<![\w.,/-])(?:[A-Z]{2}[0-9]{2})?(?:[0-9]{8,24}|[0-9]{3,6}(?:[ -][0-9]{2,6}){2,6})(?![\w/-]|[.,][0-9])")
_CONTACT = re.compile(r"(?<![\w.,/-])\(?[0-9]{2,5}\)?[ /-]{1,2}[0-9]{3,4}[ -]?[0-9]{3,5}(?![\w/-]|[.,][0-9])")
# The surname is only looked at, so that a title before the given name hides neither.
_PERSON = re.compile(r"\b([A-ZÀ-Þ][a-zß-ÿ]+)(?=((?: [A-ZÀ-Þ]\.)? [A-ZÀ-Þ][a-zß-ÿ]+(?:-[A-ZÀ-Þ][a-zß-ÿ]+)?)\b)")

# First digits of card numbers, by network.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    Alexander Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Christian Claire Claudia Daniel
    David Elena Elizabeth Emily Emma Eva Francisco François George Hans Isabel Jack James Jean Jennifer Jessica Joan
    John José Juan Julia Karl Katharina Klaus Laura Lea Linda Lucas Luis Manuel Maria María Marie Martin Mary Matthew
    Max Michael Michel Miguel Monika Nicolas Nicole Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Rafael
    Richard Robert Sabine Sandra Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split())
# Words that follow a given name in names of places and bodies.
NOT_SURNAMES = frozenset("Airport Avenue Bridge Church City College Foundation Hall Hospital Island Park Platz Prize Road "
                         "School Square Street University".split())
# Words before personal data, and before numbers of other things.
PERSONAL_WORDS = re.compile(
    r"\b(?:account|call|card|cell|cliente?|contact|cuenta|customer|dr|frau|fax|herr|iban|karte|konto|kunde|mme|mobile?|"
    r"mr|mrs|ms|name|nom|nombre|patient|phone|señora?|signed|ssn|tarjeta|tel|telefon|teléfono|téléphone|visa)\b", re.I)
OTHER_WORDS = re.compile(
    r"\b(?:article|commit|doi|edition|figure|id|invoice|isbn|issn|item|licen[cs]e|line|no|number|order|page|part|price|"
    r"rfc|section|serial|size|table|total|version|vol|year)\b|[$€£%#=<>{}\\]", re.I)


def _luhn(digits: str) -> bool:
    values = list(map(int, reversed(digits)))
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        if start < at and (host := _EMAIL_HOST.match(text, at + 1)):
            end = host.end()
            yield start, end
        else:
            # No address reaches back over this sign.
            end = at + 1
        at = text.find("@", max(end, at + 1))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the spans in usual form, in that order: e-mail
    addresses, IP addresses (four parts up to 255), card numbers (12 to 19 digits with a
    right check digit) and phone numbers (from ``+`` on, 9 to 15 digits). Spans of one
    kind never overlap; where a match fails its check, the search goes on behind it."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m.group())) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidate_spans(text: str, plain: Sequence[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further spans that may be personal, as :func:`plain_spans`; none overlaps a span
    in ``plain`` or another one."""
    found = [(m.start(), 4, m.end()) for m in _ACCOUNT.finditer(text)]
    found += [(m.start(), 5, m.end()) for m in _CONTACT.finditer(text)]
    found += [(m.start(), 6, m.end(2)) for m in _PERSON.finditer(text) if m.group(1) in GIVEN_NAMES]
    if not found:
        return found
    kept, end, taken, at = [], 0, sorted((s, e) for s, _, e in plain), 0
    reach = 0
    for span in sorted(found):
        while at < len(taken) and taken[at][0] < span[2]:
            reach = max(reach, taken[at][1])
            at += 1
        if span[0] >= max(end, reach):
            kept.append(span)
            end = span[2]
    return kept


# ---------------------------------------------------------------------------
# Labelers: 1 for personal, -1 against, 0 for no opinion


def _form(kind: str, span: str, digits: str) -> int:
    if kind in ("person", "email", "ip"):
        return 0
    if len(set(digits)) <= 2 or digits in "01234567890123456789" or re.match(r"(?:19|20)[0-9]{2}[ -]?[01][0-9]", span):
        return -1
    return 1 if len(digits) in ((15, 16) if kind in ("card", "account") else (10, 11)) else 0


def _lists(kind: str, span: str, digits: str) -> int:
    if kind == "person":
        return -1 if span.rsplit(" ", 1)[-1] in NOT_SURNAMES else 1
    if kind in ("card", "account"):
        return 1 if len(digits) > 12 and digits.startswith(CARD_PREFIXES) or span[:2].isalpha() else 0
    return 1 if span[0] in "(0+" else 0


def _words_before(before: str) -> int:
    personal = [m.end() for m in PERSONAL_WORDS.finditer(before)]
    other = [m.end() for m in OTHER_WORDS.finditer(before)]
    return int(max(personal, default=0) > max(other, default=0)) - int(max(other, default=0) > max(personal, default=0))


def _surroundings(before: str, after: str) -> int:
    """Numbers among numbers are tables and measures; among words they are not."""
    near = before[-20:] + after[:20]
    words, digits = sum(c.isalpha() for c in near), sum(c.isdigit() for c in near)
    return 1 if words > 3 * digits else -1 if digits > words else 0


def votes_on(text: str, span: tuple[int, int, int]) -> tuple[int, ...]:
    """The vote of each labeler on one span."""
    start, kind, end = span
    inside, name = text[start:end], KINDS[kind]
    digits = _NOT_DIGIT.sub("", inside)
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    return _form(name, inside, digits), _lists(name, inside, digits), _words_before(before), _surroundings(before, after)


def estimate_votes(times: dict[tuple[bool, tuple[int, ...]], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a span with given votes is personal.

    ``times`` says how often each combination of votes occurs, apart for certain cases
    and candidates. Labelers are taken as independent of each other. Each one starts as
    somewhat better than chance, which also settles what is "for" and what "against".
    """
    rows = sorted(times)
    n = np.array([times[r] for r in rows], float)
    certain = np.array([r[0] for r in rows])
    votes = np.array([r[1] for r in rows]) + 1
    start = np.array([[1.0, 4.0, 10.0], [10.0, 4.0, 1.0]])  # personal, not personal: against, none, for
    odds = votes.sum(axis=1) - votes.shape[1]
    belief = np.where(certain, 1.0, 1 / (1 + np.exp(-odds.astype(float))))
    for _ in range(rounds):
        log = np.zeros((2, len(rows)))
        for k, weight in enumerate((belief * n, (1 - belief) * n)):
            # Certain cases teach how labelers vote, not how frequent personal data is.
            log[k] = np.log(weight[~certain].sum() + 1)
            for labeler in votes.T:
                seen = start[k] + np.bincount(labeler, weight, 3)
                log[k] += np.log(seen / seen.sum())[labeler]
        belief = np.where(certain, 1.0, 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50))))
    return {r[1]: float(b) for r, b in zip(rows, belief, strict=True) if not r[0]}


# ---------------------------------------------------------------------------
# The classifier


def _features(text: str, span: tuple[int, int, int]) -> list[int]:
    """Numbers of the span's features: its form and the words beside it."""
    start, kind, end = span
    inside, name = text[start:end], KINDS[kind]
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    form = inside.split(" ")[0] if name == "person" else re.sub("[0-9]", "9", inside)
    words = [w.lower() for w in re.findall(r"[^\W\d_]+|[^\w\s]", before)[-3:]]
    seen = [name, f"{name} {form}", f"{name} {inside[:1]}", f"{name} {sum(c.isdigit() for c in inside)}",
            *[f"before {w}" for w in words], f"next {after[:1].strip()}", f"last {before[-1:].strip()}"]
    return [zlib.crc32(s.encode("utf-8", "replace")) % FEATURES for s in seen]


@dataclass(frozen=True)
class SpanModel:
    """A weight for each feature; none if there was nothing to learn from."""

    weights: np.ndarray | None

    def is_personal(self, text: str, span: tuple[int, int, int]) -> bool:
        return self.weights is not None and float(self.weights[_features(text, span)].sum()) > 0


def _train(features: list[list[int]], belief: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic regression on probabilities, by gradient steps of adaptive size."""
    sizes = [len(f) for f in features]
    at, row = np.concatenate(features), np.repeat(np.arange(len(features)), sizes)
    weights, history = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, weights[at], len(features))
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - belief
        slope = np.bincount(at, error[row], FEATURES) / len(features) + 1e-5 * weights
        history += slope**2
        weights -= 0.3 * slope / np.sqrt(history)
    return weights


def fit_spans(docs: DataFrame, text_col: str = "text", spans: int = FIT_SPANS) -> SpanModel:
    """Learn from the votes on all candidates of ``docs``.

    Votes are counted over every document. The classifier reads all candidates up to
    ``spans``, beyond that those with the smallest hashes.
    """
    seen = "seen array<struct<certain: boolean, votes: array<int>, features: array<int>>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        for batch in batches:
            rows = []
            for value in batch.column(batch.num_columns - 1):
                text = value.as_py() or ""
                plain = plain_spans(text)
                rows.append([
                    {"certain": s[1] < len(PLAIN_KINDS), "votes": votes_on(text, s), "features": _features(text, s)}
                    for s in (*plain, *candidate_spans(text, plain))
                ])
            kind = pa.list_(pa.struct({"certain": pa.bool_(), "votes": pa.list_(pa.int32()), "features": pa.list_(pa.int32())}))
            yield batch, [pa.array(rows, kind)]

    found = cut_lineage(add_from_text(docs.select(text_col), text_col, seen, run).select(F.inline("seen")), "spans")
    # At most three votes to the power of four labelers, certain or not.
    counted = found.groupBy("certain", "votes").agg(F.count("*").alias("n")).collect()
    belief = estimate_votes({(r["certain"], tuple(r["votes"])): r["n"] for r in counted}) if counted else {}
    if not belief:
        return SpanModel(None)
    used = found.where("not certain").orderBy(F.xxhash64("features", "votes"), "features", "votes").limit(spans).collect()
    return SpanModel(_train([r["features"] for r in used], np.array([belief[tuple(r["votes"])] for r in used])))


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans`` added: (kind, start, end) by start and kind.

    Places count characters from 0; ``end`` is the place after the last one. A text
    that is NULL or empty has none. Spans in usual form are always there, those of the
    kinds ``account``, ``contact`` and ``person`` if the model takes them for personal.
    An existing column ``spans`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        judge = shared.value
        for batch in batches:
            offsets, rows = [0], []
            for value in batch.column(batch.num_columns - 1):
                text = value.as_py() or ""
                plain = plain_spans(text)
                rows += sorted(plain + [s for s in candidate_spans(text, plain) if judge.is_personal(text, s)])
                offsets.append(len(rows))
            start, kind, end = zip(*rows, strict=True) if rows else ((), (), ())
            fields = [pa.array([KINDS[k] for k in kind], pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64())]
            entries = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
            yield batch, [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)]

    return add_from_text(docs, text_col, "spans array<struct<kind: string, start: bigint, end: bigint>>", run)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every row of the ``documents`` table: how many spans in usual
    form of each kind, their checksum, and all spans as text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_spans(docs)).select("doc_id", "spans")
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PLAIN_KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
