"""Merkle manifests: every digest and proof equals a plain recursive version."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from martwright.llm import manifest

SCHEMA = "doc_id long, source string, text string, tree string, place int"


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _up(nodes):
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([_h("".join(rows[-1][i:i + 16])) for i in range(0, len(rows[-1]), 16)])
    return rows


def _siblings(rows, i):
    out = []
    for row in rows[:-1]:
        start = i - i % 16
        out.append((row[start:i], row[i + 1:start + 16]))
        i //= 16
    return out


def _expected(rows, altered):
    groups = defaultdict(list)
    for doc_id, source, text, *_ in rows:
        groups[source].append((doc_id is not None, doc_id, _leaf(doc_id, text), _leaf(doc_id, altered(doc_id, text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(groups[s], key=lambda r: (r[0], r[1] or 0, r[2])),) for s in order}
    trees = {s: (rows_, _up([r[2] for r in rows_])) for s, (rows_,) in trees.items()}
    top = _up([trees[s][1][-1][0] for s in order])
    found = Counter()
    for at, source in enumerate(order):
        members, tree = trees[source]
        for i, (_, doc_id, leaf, claim) in enumerate(members):
            way = _siblings(tree, i) + _siblings(top, at)
            node = claim
            for left, right in way:
                node = _h("".join([*left, node, *right]))
            proof = "".join("".join(left + right) for left, right in way)
            found[doc_id, leaf, tree[-1][0], top[-1][0], proof, node, node == top[-1][0]] += 1
    return found


def _prove(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.prove_rows(docs, "source", "doc_id", manifest.field_digest([F.col("doc_id"), F.col("text")]),
                                manifest.field_digest([F.col("doc_id"), changed]))
    return Counter(tuple(r) for r in found.collect())


def _lower_fifth(doc_id, text):
    return text.lower() if text is not None and doc_id is not None and doc_id % 5 == 0 else text


def test_proofs_equal_a_plain_version(spark):
    big = 2**60
    rows = [(big + i, "hot", f"Text {i}", "x", 1) for i in range(4500)]
    rows += [(i, f"s{i % 20}", None if i % 7 == 0 else f"é {i}", None, None) for i in range(300)]
    rows += [(7, "s7", "Twice", "x", 1)] * 2 + [(None, None, "no id", "x", 1), (None, "hot", None, "x", 1), (1, "", "", "", 0)]
    found = _prove(spark, rows)
    assert found == _expected(rows, _lower_fifth)
    assert 0 < sum(n for r, n in found.items() if not r[-1]) < len(rows) / 5


def test_single_rows_and_empty_tables(spark):
    assert _prove(spark, [(1, "a", "One", None, None)]) == _expected([(1, "a", "One")], _lower_fifth)
    assert not _prove(spark, [])


def test_more_tiers_give_the_same_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "SUPERBLOCK", 16)
    leaves = [_h(str(i)) for i in range(20)]
    assert manifest._reduce(leaves, manifest._levels(20)) == _up(leaves)[:2]
