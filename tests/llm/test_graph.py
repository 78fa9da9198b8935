"""Connected components against a plain search."""

from __future__ import annotations

import random

import numpy as np

from tierforge.llm import filters, linking
from tierforge.llm.graph import components


def by_search(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for pair in links if pair[0] != pair[1] for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_chains_stars_and_repeated_links(spark):
    r = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    loose = [(r.randrange(1000, 1200), r.randrange(1000, 1200)) for _ in range(90)]
    links = [*chain, *star, *loose, *star[:3], (-4, 9), (9, -4), (5, 5)]
    r.shuffle(links)
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({x["node"] for x in found})
    assert {x["node"]: x["component"] for x in found} == by_search(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_copies_of_one_text_cost_few_comparisons(spark):
    # The first copies have three elements of their own and are linked with the original, the others have four and stay alone.
    def copy(i, own):
        gone = {(own * i + k) % 40 for k in range(own)}
        return [x for x in range(40) if x not in gone] + [100 + 4 * i + k for k in range(own)]

    sets = {0: list(range(40)), **{i: copy(i, 3 if i < 60 else 4) for i in range(1, 120)}}
    table = spark.createDataFrame([(k, v) for k, v in sets.items()], "node bigint, s array<bigint>").persist()
    given = []

    def links(pairs):
        given.append(pairs.count())
        return linking.similar_pairs(pairs, table, 85)

    lists = spark.createDataFrame([(t, k, len(v), 0) for k, v in sets.items() for t in v if t < 40], "token bigint, node bigint, n int, place int")
    groups = linking.link_groups(lists, links, 85, table.select("node", linking.sketch("s").alias("sketch")))
    assert {tuple(r) for r in groups.collect()} == {(i, 0) for i in range(60)}
    assert sum(given) < 3 * len(sets)


def test_a_short_list_has_a_small_filter(spark):
    values = np.arange(1000, dtype="i8") * 7_919_000_000_007
    some, more = (filters.filter_of(spark.createDataFrame([(int(v),) for v in part], "k bigint"), "k") for part in (values[:20], values[20:]))
    assert some.nbytes < more.nbytes < 100_000
    assert filters.passes(some, values[:20]).all() and filters.passes(some, values[20:]).mean() < 0.05
    assert filters.passes(filters.either(some, more), values).all()
