"""Connected components against a plain search, on random graphs."""

import random

from citysense.operators.components import connected_components


def test_smallest_node_reachable_from_each(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(n, n + 1) for n in range(1000, 1200)] + [(7, 7), (2000, 2000)]
    least = {n: n for edge in edges for n in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert got == {n: low for n, low in least.items() if n != low}
