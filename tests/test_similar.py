"""The join of nearly equal texts against comparing all of them."""

import random

from blotter.operators.similar import closest_text
from blotter.plans.addresses import positions_by_address


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_text_equals_all_comparisons(spark):
    rng = random.Random(13)
    known = {(rng.choice("pq"), "".join(rng.choices("abé 1", k=rng.choice([0, 1, 2, 3, 4, 5, 8, 9, 13])))) for _ in range(250)}
    texts = {(rng.choice("pqr"), "".join(rng.choices("abé 1", k=rng.randint(0, 14)))) for _ in range(150)}
    for group, text in list(known)[:120]:
        letters = list(text)
        for _ in range(rng.randint(1, 4)):
            at = rng.randint(0, len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "1"])
        texts.add((group, "".join(letters)))
    for most in (1, 3):
        found = closest_text(
            spark.createDataFrame([*texts, ("p", None)], "area string, text string"),
            spark.createDataFrame([*known, ("p", None)], "area string, text string"), "text", by=["area"], most=most,
        )
        want = {}
        for group, text in texts:
            near = [(d, k) for g, k in known if g == group and (d := edits(text, k)) <= most]
            if near:
                want[group, text] = min(near, key=lambda m: (m[0], m[1].encode()))
        assert {(r.area, r.text): (r.edit_distance, r.matched) for r in found.collect()} == want


def test_mistyped_addresses_get_the_usual_position(spark):
    located = [(n, 1, "100 ELM ST", 34.0, -118.0) for n in range(3)] + [(9, 1, "100 ELM ST", 33.0, -118.0), (8, 1, "200 OAK AV", 34.2, -118.2)]
    lost = [(20, 1, "100 LM ST", 0.0, 0.0), (20, 1, "100 LM ST", 0.0, 0.0), (21, 2, "100 ELM ST", None, None), (22, 1, None, 34.0, 0.0)]
    reports = spark.createDataFrame(located + lost, "dr_no long, area int, address string, lat double, lon double")
    found = sorted(map(tuple, positions_by_address(reports).collect()))
    assert found == [(20, 1, "100 LM ST", "100 ELM ST", 1, 34.0, -118.0)] * 2 + [
        (21, 2, "100 ELM ST", None, None, None, None), (22, 1, None, None, None, None, None)]
