import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, concat, lit, when

from footfall.llm import manifest, queries
from footfall.llm.manifest import Manifest
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_same_rows, table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_corpus(spark, rows):
    return with_conflicting_columns(table(spark, rows, SCHEMA))


def make_uneven_source_rows() -> list[tuple]:
    """Build rows with source sizes near powers of three, plus nulls and duplicate ids and rows."""
    rng = random.Random(0)
    sizes = {
        "hot": 250,
        None: 28,
        "": 27,
        "～": 1,
        "😀": 2,
        "a": 3,
        "B": 4,
        "c": 9,
        "d": 10,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-99, 9999), len(sources))
    rows = [
        (n, source, "aa", 7, random_text(rng, 5)) for n, source in zip(ids, sources)
    ]
    rows += [(5, "odd", None, None, text) for text in EDGE_CASE_TEXTS * 2]
    return rows + [(None, "odd", "", -1, random_text(rng, 100_000))]


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_match_reference_merkle_tree(
    spark, monkeypatch, configure, tmp_path, arity
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(manifest, "BLOCK_NODES", 10)
    monkeypatch.setattr(manifest, "BUCKET_LEAVES", 20)
    Manifest.build(make_corpus(spark, make_uneven_source_rows()), arity).save(
        str(tmp_path / "manifest")
    )
    expected = [
        (row[0], *rest)
        for row, *rest in brute_force.manifest(make_uneven_source_rows(), arity)
    ]
    assert_same_rows(
        Manifest.load(spark, str(tmp_path / "manifest")).proofs(), expected
    )


def test_only_unmodified_copies_pass_verification(spark):
    # Deliberately corrupt the copies of odd-numbered documents.
    copy_col = when(col("doc_id") % 2 == 1, concat("text", lit("!"))).otherwise(
        col("text")
    )
    rows = [(n, f"s{n % 4}", None, n, "text" if n != 3 else None) for n in range(30)]
    actual = queries.verify_copies(
        make_corpus(spark, rows).withColumn("copy", copy_col), "copy"
    )
    expected = [(n, n % 2 == 0 or n == 3) for n in range(30)]
    assert_same_rows(actual.select("doc_id", "verified"), expected)


def test_saved_manifest_audits_copy_and_detects_missing_leaf(spark, tmp_path):
    def make_docs(*rows, lang="aa"):
        return make_corpus(
            spark, [(doc_id, "s", lang, 0, text) for doc_id, text in rows]
        )

    unchanged = (None, "a"), (1, None), (2, "twice"), (2, "twice")
    original = make_docs(*unchanged, (3, None), (4, "gone"), (5, "once"))
    fields = ["doc_id", "text"]
    keep = ["doc_id", "a.b"]
    Manifest.build(original, fields=fields, keep=keep).save(str(tmp_path / "manifest"))
    loaded = Manifest.load(spark, str(tmp_path / "manifest"))

    # Deliberately corrupt the copy, and then the manifest's leaves.
    corrupted = make_docs(
        *unchanged,
        (3, ""),
        (5, "once"),
        (5, "once"),
        (6, "new"),
        lang="not committed to",
    )
    expected = [
        (None, 1, 1, 1, "intact"),
        (1, 1, 1, 1, "intact"),
        (2, 2, 2, 2, "intact"),
    ]
    expected += [
        (3, 1, 1, 0, "changed"),
        (4, 1, 0, 0, "missing"),
        (5, 1, 2, 1, "changed"),
    ]
    assert_same_rows(
        loaded.audit(corrupted).drop("a.b"), [*expected, (6, 0, 1, 0, "added")]
    )
    assert {row.status for row in loaded.audit(make_docs()).collect()} == {"missing"}
    assert loaded.leads_to(root := loaded.root)
    assert not replace(loaded, leaves=loaded.leaves.filter("first != 5")).leads_to(root)


def test_replacing_sources_matches_full_rebuild_and_reports_changes(spark):
    def make_rows(source, texts):
        return [(doc_id, source, "aa", 0, text) for doc_id, text in texts.items()]

    unchanged = make_rows("a", dict.fromkeys(range(10), "stays")) + make_rows(
        "😀", {10: None}
    )
    old_rows, new_rows = make_rows(None, {11: "x", 12: "y", 13: "z"}), make_rows(
        None, {11: "x", 12: ""}
    )
    new_rows += make_rows("b", dict.fromkeys(range(20, 24), "new"))
    before = Manifest.build(make_corpus(spark, unchanged + old_rows))
    after = before.with_sources(Manifest.build(make_corpus(spark, new_rows)))
    expected = [
        (row[0], *rest) for row, *rest in brute_force.manifest(unchanged + new_rows, 3)
    ]
    assert_same_rows(after.proofs(), expected)
    assert after.leads_to(after.root)

    added = [(doc_id, 0, 1, 0, "added") for doc_id in range(20, 24)]
    changes = [(12, 1, 1, 0, "changed"), (13, 1, 0, 0, "missing"), *added]
    assert_same_rows(before.changes(after), changes)
    rebuilt = Manifest.build(make_corpus(spark, [])).with_sources(before)
    assert rebuilt.root == before.root and before.changes(rebuilt).isEmpty()
    with pytest.raises(ValueError, match="arity"):
        before.with_sources(replace(after, arity=2))


def test_single_row_root_equals_leaf_hash(spark):
    result = Manifest.build(make_corpus(spark, [(None,) * 5]), keep=["rank", "a.b"])
    digest = brute_force.sha256("-----")
    assert_same_rows(result.proofs(), [("extra", "extra", digest, digest, digest, [])])


def test_empty_input_has_no_root(spark):
    result = Manifest.build(make_corpus(spark, []))
    assert result.root is None and result.proofs().count() == 0
