"""The Merkle manifest against trees built node by node in Python; odd rows included. All rows are made up for the tests."""

import zlib
from hashlib import sha256

import pytest

from ledgerline.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string, hash string, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and for each node what stands left and right of it at each level."""
    steps, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for n, place in enumerate(at):
            begin = place - place % 3
            steps[n].append(("".join(level[begin:place]), "".join(level[place + 1 : begin + 3])))
            at[n] = place // 3
        level = [digest(*level[n : n + 3]) for n in range(0, len(level), 3)]
    return level[0], steps


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))) for s in names}
    trees = {s: tree([leaf(r[:5]) for r in ordered[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    out = []
    for s, up in zip(names, above):
        for row, own in zip(ordered[s], trees[s][1]):
            steps = own + up
            changed = list(row[:5])
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4]:
                changed[4] = row[4].replace("\n", "")
            node = leaf(changed)
            for left, right in steps:
                node = digest(left, node, right)
            out.append((row[0], leaf(row[:5]), trees[s][0], root, digest(*[a + b for a, b in steps]), node, node == root))
    return out


def documents(count):
    rows = [(n * 2, "big", "en", n % 90, f"line {n}\nnext" if n % 3 else f"line {n}", "x", "y") for n in range(count)]
    rows += [(n * 2 + 1, f"häuser {n % 5}", None, None, "text\n", "x", "y") for n in range(40)]
    rows += [(100_000 + n, f"single {n}", "de", 1, None, None, None) for n in range(10)]
    return rows + [(-7, None, None, None, None, None, None), (None, None, "fr", 2, "", "x", "y"), (-7, "", "fr", 2, "é\n" * 5000, "x", "y"), (-7, "", "fr", 2, "é\n" * 5000, "x", "y")]


@pytest.mark.parametrize("count", [1, 243, 244, 800])
def test_manifest_equals_trees_built_node_by_node(spark, tmp_path, count):
    rows = documents(count)
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(rows)))


def test_many_sources_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 3)
    rows = [(n, f"host {n % 31}" if n % 2 else "hot", None, None, str(n)) for n in range(150)]
    leaves = spark.createDataFrame([(r[0], r[1], leaf(r)) for r in rows], "doc_id long, source string, leaf string")
    found = manifest.manifest(leaves)
    steps = {r["doc_id"]: "".join(s["left"] + s["right"] for s in r["steps"]) for r in found.collect()}
    assert {i: digest(text) for i, text in steps.items()} == {r[0]: r[4] for r in expected(rows)}


def test_empty_table_gives_an_empty_manifest(spark):
    assert manifest.manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).collect() == []
