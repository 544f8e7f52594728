"""Merkle manifests against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from streamtables.llm.merkle import folded, merkle_manifest, proof_text, row_digest

SCHEMA = "doc_id long, lang string, text string, path string, at int"
h = lambda text: hashlib.sha256(text.encode()).hexdigest()
field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of some leaves, and for each the digests left and right of it on the way up."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place, strict=True):
            run = at // fanout * fanout
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + fanout])))
        nodes = [h("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
        place = [at // fanout for at in place]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_manifest(spark, fanout):
    sizes = {None: 3, "": 1, "a": 65, "b": 9, "é": 8, "Z": 2, "水": 1, "c": 17, "d": 1}
    rows = [(i * 7 % 66 if i else None, lang, f"text É {i % 5}" if i % 4 else None, "x", 1) for lang, n in sizes.items() for i in range(n)]
    rows += [rows[10], rows[10]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle_manifest(docs, row_digest("doc_id", "lang", "text"), "lang", "doc_id", fanout).withColumn("again", folded("leaf")).withColumn("other", folded(F.sha2("leaf", 256))).withColumn("proof", proof_text())
    want, roots = {}, []
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        leaves = sorted((r[0] is not None, r[0] or 0, h("".join(map(field, r[:3])))) for r in rows if r[1] == lang)
        subroot, paths = tree([x[2] for x in leaves], fanout)
        want[subroot] = [(x[1] if x[0] else None, x[2], path) for x, path in zip(leaves, paths, strict=True)]
        roots.append(subroot)
    root, above = tree(roots, fanout)
    full = [(i, leaf, subroot, path + top) for subroot, top in zip(roots, above, strict=True) for i, leaf, path in want[subroot]]
    found = got.collect()
    assert sorted(((r.id, r.leaf, r.subroot, [tuple(s) for s in r.path]) for r in found), key=str) == sorted(full, key=str)
    assert {(r.root, r.again) for r in found} == {(root, root)}
    assert all(r.other != root and r.proof == "".join(a + b for a, b in r.path) for r in found)


def test_empty_table_and_single_row(spark):
    make = lambda rows: merkle_manifest(spark.createDataFrame(rows, SCHEMA), row_digest("text"), "lang", "doc_id").collect()
    assert make([]) == []
    (only,) = make([(1, None, None, None, None)])
    assert (only.leaf, only.subroot, only.root, only.path) == (h("-"), h("-"), h("-"), [])
