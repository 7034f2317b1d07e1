"""One spelling per place."""

import random
import unicodedata
from collections import Counter, defaultdict

from helpers import image_row, images_df
from litterlens.operators import addresses
from litterlens.plans import jobs


def key(text):
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower()).split())


def expected(rows):
    places = defaultdict(list)
    for i, text in rows:
        if text is not None and text.strip():
            places[key(text)].append((i, text))
    best = {}
    for place, uses in places.items():
        counts = Counter(text for _, text in uses)
        best[place] = min(counts, key=lambda t: (-counts[t], min(i for i, u in uses if u == t)))
    return {i: best[key(text)] if text is not None and text.strip() else text for i, text in rows}


def test_most_frequent_spelling_wins(spark):
    rng = random.Random(9)
    spellings = ["Rue de l'Église", "rue de l'Église ", "RUE  DE L'ÉGLISE", "Rue de l'Eglise", "a b", "A b",
                 "a \tB", "J̌", "ǰ", " ", "", None, "İx", "i̇X"]
    rows = [(i, rng.choice(spellings)) for i in range(200)]
    reports = images_df(spark, [image_row(i, location_address=text) for i, text in rows])
    unified = addresses.unify_addresses(reports)
    got = {r.id: r.location_address for r in unified.collect()}
    assert got == expected(rows)
    again = addresses.unify_addresses(unified.drop("reported_address"))
    assert {r.id: r.location_address for r in again.collect()} == got


def test_job_on_stored_reports(spark, small_dir, scratch):
    rows = [(r.id, r.location_address, r.address)
            for r in jobs.unify_addresses(spark, small_dir, scratch).collect()]
    want = expected([r[:2] for r in rows])
    assert rows and all(want[i] == address for i, _, address in rows)
