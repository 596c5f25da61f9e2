"""The dataset manifest against trees built in plain Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dockwise.llm import manifest

COLUMNS = ("doc_id", "source", "text")


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root of ``nodes`` and each node's siblings, level by level."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at // 3 * 3
            siblings[i] += nodes[run:at] + nodes[at + 1:run + 3]
        nodes = [_sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], siblings


def _expected(rows):
    rows = sorted(((r, _leaf(r)) for r in rows),
                  key=lambda x: (x[0][1] is not None, (x[0][1] or "").encode(), x[0][0] is not None, x[0][0] or 0, x[1]))
    groups = [list(g) for _, g in groupby(rows, key=lambda x: x[0][1])]
    trees = [_tree([leaf for _, leaf in g]) for g in groups]
    root, tops = _tree([subroot for subroot, _ in trees])
    return sorted((str(row[0]), leaf, subroot, root, _sha(*own, *top))
                  for g, (subroot, siblings), top in zip(groups, trees, tops) for (row, leaf), own in zip(g, siblings))


def _check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows],
                                 "doc_id long, source string, text string, leaf string, path string")
    found = manifest.dataset_manifest(docs, COLUMNS, carried={"changed": F.concat(docs["text"], F.lit("!"))})
    found = found.select("*", manifest.proof_digest(F.col("path")).alias("proof"),
                         manifest.folded(F.col("leaf"), F.col("path")).alias("again"),
                         manifest.folded(F.sha2("changed", 256), F.col("path")).alias("other")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == _expected(rows)
    assert all(r.again == r.root and r.other != r.root for r in found)


@pytest.mark.parametrize("height", [1, 2, 6])
def test_trees_of_all_sizes(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** height)
    sizes = {None: 1, "": 2, "a": 3, "é": 4, "b": 9, "B": 10, "hot": 120, "z": 28}
    rows = [(i * 7 % 1000 + 1000 * at, source, f"text {i}\n") for at, (source, n) in enumerate(sizes.items()) for i in range(n)]
    _check(spark, rows)


def test_nulls_and_repeated_rows(spark):
    _check(spark, [(None, None, None), (None, None, None), (1, None, ""), (1, None, "-"), (2, "s", "a" * 100_000),
                   (2, "s", "a" * 100_000), (3, "s", None), (None, "s", "ü")])


def test_one_record_and_none(spark):
    _check(spark, [(5, "only", "text")])
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.dataset_manifest(empty, COLUMNS).count() == 0
