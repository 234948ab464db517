"""Properties under several ids.  The small rows here are made up for the tests."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

from lodgelens import queries as Q
from lodgelens.functions.cleaning import description_tokens, normalized_description
from lodgelens.operators import relisted
from lodgelens.operators.history import listing_snapshot
from lodgelens.operators.relisted import relisted_properties
from lodgelens.sources.tables import read_table


def plain_properties(listings):
    """Every two listings compared; ``listings`` has id, latitude, longitude and words."""
    known = {i: (radians(lat), radians(lon), set(zip(w, w[1:], w[2:]))) for i, lat, lon, w in listings
             if lat is not None and lon is not None and len(w) > 2}
    root = {i: i for i, *_ in listings}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, (lat, lon, own) in known.items():
        for b, (o_lat, o_lon, other) in known.items():
            if a < b and 2 * len(own & other) >= len(own | other):
                h = sin((o_lat - lat) / 2) ** 2 + cos(lat) * cos(o_lat) * sin((o_lon - lon) / 2) ** 2
                if 2 * 6371 * asin(min(1, sqrt(h))) <= 0.3:
                    least, most = sorted((top(a), top(b)))
                    root[most] = least
    tops = [top(i) for i in root]
    return {(i, p, tops.count(p)) for i, p in zip(root, tops)}


def test_links_chain_by_place_and_text(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, "47.6000", text), (3, "47.6020", text + " eleven"), (9, "47.6040", text + " eleven twelve"), (4, "47.7", text),
            (10, "47.6000", "a b c d"), (11, "47.6000", "a b c e"), (12, "47.6", "a b"), (13, "47.6", "a b"), (14, "", text), (15, "47.6000", text)]
    scrapes = spark.createDataFrame(
        [(i, i, dt.datetime(2016, 6, 1), lat, "-122.3", words) for i, lat, words in rows]
        + [(100, 4, dt.datetime(2016, 3, 1), "47.6", "-122.3", text)],
        "copy_id bigint, listing_id bigint, scraped_at timestamp, latitude string, longitude string, description string")
    expected = {(i, 3, 4) for i in (3, 5, 9, 15)} | {(i, i, 1) for i in (4, 10, 11, 12, 13, 14)}
    assert {tuple(r) for r in relisted_properties(scrapes.union(scrapes)).collect()} == expected
    assert relisted_properties(scrapes.limit(0)).count() == 0


def test_a_crowded_quarter_with_common_phrases_stays_small(spark, monkeypatch):
    rng = random.Random(3)
    listings = []
    for i in range(300):
        words = [rng.choice("abcdefghijkl") for _ in range(rng.choice([3, 60, 250]))]
        if i % 5 == 0 and i:
            # Shares about half of its triples with an earlier listing.
            words = rng.choice(listings)[3][:]
            for _ in range(len(words) // rng.choice([8, 10, 12])):
                words[rng.randrange(len(words))] = "new"
        listings.append((i, 47.6 + rng.randrange(40) / 10_000, -122.3, words))
    scrapes = spark.createDataFrame(
        [(i, i, dt.datetime(2016, 6, 1), str(lat), str(lon), " ".join(words)) for i, lat, lon, words in listings],
        "copy_id bigint, listing_id bigint, scraped_at timestamp, latitude string, longitude string, description string")
    written = []

    def counted(df, name, save=relisted.saved):
        table = save(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(relisted, "saved", counted)
    result = {tuple(r) for r in relisted_properties(scrapes).collect()}
    assert result == plain_properties(listings) and any(n > 1 for *_, n in result)
    assert sum(written) < 5 * len(listings)


def test_properties_equal_a_plain_comparison(spark, tables):
    scrapes = read_table(spark, tables, "listing_scrapes")
    listings = [tuple(r) for r in listing_snapshot(scrapes).select(
        "id", "latitude", "longitude", description_tokens(normalized_description("description"))).collect()]
    result = [tuple(r) for r in Q.relisted_properties(spark, tables).collect()]
    assert len(result) == len(listings) and set(result) == plain_properties(listings)
    assert any(n > 1 for *_, n in result)
