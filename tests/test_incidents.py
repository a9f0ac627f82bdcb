"""Links between gas episodes against a search over all pairs, on episodes made up for the test."""

import math
import random
from datetime import datetime, timedelta

from citysense.operators.incidents import linked_episodes

EPISODE = "id long, sensor string, latitude double, longitude double, started_at timestamp_ntz, ended_at timestamp_ntz"


def km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def groups(nodes, pairs):
    least = {n: n for n in nodes}

    def top(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        least[high] = low
    return {n: top(n) for n in nodes}


def test_links_join_the_same_episodes_as_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for n in range(400):
        start = datetime(2026, 3, 1) + timedelta(seconds=rng.randrange(4 * 86400))
        lat, lon = rng.choice([(41.8, -87.6), (0.0, 179.99), (0.0, -179.99)])
        length = rng.choice([0, 60, 3000, 100_000 if n % 40 == 0 else 0])
        rows.append((n, rng.choice("ab"), lat + rng.uniform(-0.06, 0.06), lon + rng.uniform(-0.009, 0.009), start, start + timedelta(seconds=length)))
    hour = timedelta(hours=1)
    pairs = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] and km(a[2:4], b[2:4]) <= 3
             and a[4] <= b[5] + hour and b[4] <= a[5] + hour]
    expected = groups(range(400), pairs)
    assert 20 < len(set(expected.values())) < 380
    got = linked_episodes(spark.createDataFrame(rows, EPISODE).repartition(3)).collect()
    assert groups(range(400), map(tuple, got)) == expected


def test_links_do_not_grow_with_the_square_of_the_episodes(spark):
    at = datetime(2026, 3, 1, 12)
    rows = [(n, "o3", 41.8 + n * 1e-6, -87.6, at, at + timedelta(minutes=5)) for n in range(300)]
    assert 299 <= linked_episodes(spark.createDataFrame(rows, EPISODE)).count() <= 8 * 300
