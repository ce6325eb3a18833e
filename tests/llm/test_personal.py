"""Personal data: fixed patterns against plain expressions, the classifier on texts whose
personal data is known. All names and numbers are made up for the test."""

import random
import re

from blotter.llm.personal import (
    KINDS, SpanModel, estimate_votes, find_personal_data, fit_spans, plain_spans,
)


def passes_check_digit(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 if place % 2 else 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def spans_by_pattern(text):
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 12 <= len(d) <= 19 and passes_check_digit(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 9 <= len(d) <= 15),
    ]
    return sorted(
        (m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text)
        if valid(m.group(), re.sub("[^0-9]", "", m.group()))
    )


def test_plain_spans_equal_patterns():
    rng = random.Random(1)
    for letters in ("a.@-1", "@.a", "12. -+(", "0123456789 -", "0123456789+ ().-@a._%é"):
        for _ in range(4000):
            text = "".join(rng.choices(letters, k=rng.randint(0, 45)))
            assert plain_spans(text) == spans_by_pattern(text), text


def test_long_runs_take_one_pass():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "@" * 300_000, "+" * 300_000, "1." * 150_000, "1 " * 150_000):
        plain_spans(text)


def made_up_document(rng, personal):
    filler = "the report of that day says nothing about who was there and when it ended".split()
    words = rng.choices(filler, k=30)
    number = "4" + "".join(rng.choices("0123456789", k=15))
    there = rng.choice([f"card {number}", f"call (555) {number[:3]}-{number[3:7]}", f"Mr Thomas {rng.choice(['Weber', 'Moreau'])}"])
    other = rng.choice([f"order no. {number[:9]}", "Thomas Street", f"{number[:8]} {number[8:]} 12 17 993 = total"])
    chosen = there if personal else other
    words.insert(rng.randrange(5, 25), chosen)
    return " ".join(words), re.sub(r"^(card|call|Mr) ", "", chosen)


def test_classifier_finds_what_patterns_miss(spark):
    rng = random.Random(3)
    fit = [(made_up_document(rng, k % 2 == 0)[0],) for k in range(600)]
    held_out = [(k, *made_up_document(rng, k % 2 == 0)) for k in range(200)]
    model = fit_spans(spark.createDataFrame(fit, "text string"))
    docs = spark.createDataFrame(held_out, "id long, text string, spans string")
    found = find_personal_data(docs, model).collect()
    right = 0
    for row in found:
        wanted = held_out[row.id][2] if row.id % 2 == 0 else None
        right += (wanted in [row.text[s.start : s.end] for s in row.spans]) if wanted else not row.spans
    assert right >= 190


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None,), ("",), ("write to someone.1@mail.example",)], "text string")
    model = fit_spans(docs)
    assert model.weights is None or not model.weights.any()
    rows = find_personal_data(docs, SpanModel(None)).collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in rows] == [[], [], [("email", 9, 31)]]
    assert find_personal_data(docs.limit(0), model).count() == 0
    assert KINDS[0] == "email"


def test_votes_of_reliable_labelers_weigh_more():
    """Two labelers agree with the certain cases, the third one votes at random."""
    times = {(True, (1, 1, 1)): 50, (True, (1, 1, -1)): 50}
    for third in (1, -1):
        times |= {(False, (1, 1, third)): 200, (False, (-1, -1, third)): 300}
    belief = estimate_votes(times)
    assert belief[1, 1, -1] > 0.9 and belief[-1, -1, 1] < 0.1
