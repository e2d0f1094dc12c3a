"""The manifest's digests and proofs against trees hashed in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from accesslens.llm.manifest import fold_proof, merkle_manifest, record_digest

SCHEMA = "doc_id long, lang string, text string, tree string, path string, hash int, node int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root(hashes):
    while len(hashes) > 1:
        hashes = [sha("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
    return hashes[0]


def manifest(spark, rows):
    table = spark.createDataFrame([(*r, "a", "b", 3, 4) for r in rows], SCHEMA)
    found = merkle_manifest(table.repartition(5), record_digest("doc_id", "lang", "text"), keep=("tree", "hash"))
    return found.select("*", fold_proof().alias("folded"), fold_proof("tree").alias("forged")).collect()


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 9, "de": 73, "é": 600, "": 2, None: 3}, {f"l{i}": 2 for i in range(20)}])
def test_manifest_equals_trees_hashed_in_python(spark, sizes):
    rows = [(i * 37 % 1009, lang, None if i % 5 == 0 else f"Text é{i}") for lang, n in sizes.items() for i in range(n)]
    groups = {lang: root([leaf(*r) for r in sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])]) for lang in sizes}
    top = root([groups[lang] for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))])
    found = manifest(spark, rows)
    assert sorted(r.leaf for r in found) == sorted(leaf(*r) for r in rows)
    assert {r.subroot for r in found} == set(groups.values())
    assert {r.root for r in found} == {r.folded for r in found} == {top}
    assert len(rows) == 1 or all(r.forged != top for r in found)


def test_repeated_rows_and_null_ids_have_proofs_too(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, "en", ""), (None, "en", None), (2, "en", "x" * 100_000)] * 3
    found = manifest(spark, rows)
    assert len(found) == 18 and {r.folded for r in found} == {r.root for r in found} and len({r.root for r in found}) == 1


def test_an_empty_table_has_no_manifest(spark):
    assert manifest(spark, []) == []


def test_a_digest_depends_on_where_values_end(spark):
    row = spark.sql("select 'ab' a, 'c' b, 'a' c, 'bc' d, cast(null as string) n")
    assert len(set(row.select(record_digest("a", "b"), record_digest("c", "d"), record_digest("a", "n"), record_digest("a", F.lit("-"))).first())) == 4
