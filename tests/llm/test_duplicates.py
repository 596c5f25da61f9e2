"""Exact and near duplicates against brute-force versions."""

import hashlib
import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

from dockwise.llm import components
from dockwise.llm.components import connected_components
from dockwise.llm.exact_dedup import exact_duplicates, frequent_digests
from dockwise.llm.simhash import near_duplicates

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _least(ids):
    known = [i for i in ids if i is not None]
    return min(known) if known else None


def _expected_exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[SPACE.sub(" ", text or "")].append(doc_id)
    return Counter((i, _least(ids), len(ids), i == _least(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for i in ids)


def test_exact_duplicates(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for counters in (2, 1000):  # with two counters most groups take the shuffled path
        assert Counter(map(tuple, exact_duplicates(odd_documents, counters=counters).collect())) == _expected_exact(rows)
    assert exact_duplicates(no_documents).count() == 0


def test_frequent_digests_are_found(spark):
    values = [b"hot"] * 400 + [b"warm"] * 150 + [str(i).encode() for i in range(450)]
    digests = spark.createDataFrame([(v,) for v in values], "digest binary").repartition(7)
    found = {bytes(r.digest) for r in frequent_digests(digests, 9).collect()}
    assert {b"hot", b"warm"} <= found and len(found) <= 9


def _fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(nodes, linked):
    group = {x: x for x in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b) and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {x: new if g == old else g for x, g in group.items()}
    return group


def test_near_duplicates(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    marks = [_fingerprint(text, 4) for _, text in rows]
    for distance in (4, 12):
        group = _groups(set(marks), lambda a, b: (a ^ b).bit_count() <= distance)
        members = defaultdict(list)
        for (doc_id, _), mark in zip(rows, marks):
            members[group[mark]].append(doc_id)
        expected = Counter((i, f"{m:016x}", _least(members[group[m]])) for (i, _), m in zip(rows, marks))
        assert Counter(map(tuple, near_duplicates(odd_documents, 4, distance).collect())) == expected
    assert near_duplicates(no_documents, 4, 4).count() == 0


def test_tiles_lose_no_link(spark, monkeypatch):
    from dockwise.llm import simhash

    monkeypatch.setattr(simhash, "TILE_ROWS", 3)  # the small bucket below is split into several tiles
    marks = [(0b1111 << i) | (1 << 40) for i in range(0, 24)] + [(1 << 63) - 5, -5]
    links = simhash.linked_marks(spark.createDataFrame([(m,) for m in marks], "mark long"), 4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert all(found.get(m, m) == min(marks[:24]) for m in marks[:24])
    assert found[(1 << 63) - 5] == -5


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_across_tasks_and_within_one(spark, monkeypatch):
    # A path of 3,000 nodes in mixed order, a node with 500 links, and a pair.
    order = [i * 7919 % 3000 for i in range(3000)]
    links = [*zip(order, order[1:]), *((5000, 5001 + i) for i in range(500)), (-4, -9)]
    table = spark.createDataFrame(links, "a long, b long").repartition(16)
    expected = {i: 0 for i in range(3000)} | {i: 5000 for i in range(5000, 5501)} | {-4: -9, -9: -9}
    expected = {node: root for node, root in expected.items() if node != root}
    steps, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda *args: steps.append(1) or stored(*args))
    for task_links, most in ((components.TASK_LINKS, 2), (300, 20)):
        steps.clear()
        found = components.connected_components(table, task_links=task_links).collect()
        assert {r.node: r.root for r in found} == expected and len(found) == len(expected)
        assert len(steps) <= most
