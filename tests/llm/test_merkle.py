"""Tests that manifests and proofs match an in-memory Merkle tree and detect data changes."""

import hashlib
import random
from dataclasses import replace
from itertools import batched, groupby

import pytest

from nightledger import scaling
from nightledger.llm import jobs
from nightledger.llm.merkle import Manifest, compute_root_from_proof, proof_digest
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import read_input_rows, rows_of


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_reference_tree(
    digests: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's sibling hashes at every level."""
    proofs, leaves_per_node = [[] for _ in digests], 1
    while len(digests) > 1:
        sibling_groups = list(batched(digests, fan_out))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        digests, leaves_per_node = [
            sha256(*group) for group in sibling_groups
        ], leaves_per_node * fan_out
    return digests[0], proofs


def build_reference_proofs(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each row. Rows must follow the documents schema."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[3] is not None,
            (r[3] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_hash(*r),
        ),
    )
    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted_rows, key=lambda row: row[3])
    ]
    trees = [
        build_reference_tree([leaf_hash(*row) for row in source_rows], fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row[0], leaf_hash(*row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def normalize_proof_rows(rows) -> list[str]:
    return sorted(repr((*row[:4], list(map(tuple, row[4])))) for row in rows)


def make_corpus(counts_by_source: dict[str | None, int]) -> list[tuple]:
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    ids = random.Random(1).sample(range(-999, 9999), len(sources))
    return [
        (doc_id, f"Text {doc_id}", "en", source, 9)
        for doc_id, source in zip(ids, sources)
    ]


EDGE_CASE_ROWS = [
    *((doc_id, text, None, "odd", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(1, "twice", "", "odd", 5)] * 2,
    (None, "no id", "de", "odd", -1),
    (None, None, None, None, None),
]


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (
            make_corpus(
                {
                    "big": 257,
                    "full": 16,
                    "lone": 1,
                    None: 17,
                    "": 2,
                    "～": 3,
                    "\U0001f3e0": 2,
                }
            )
            + EDGE_CASE_ROWS,
            16,
        ),
        (make_corpus({"hot": 70} | {f"source {i}": 1 + i % 3 for i in range(20)}), 3),
        (make_corpus({"only": 5}), 16),
        (make_corpus({"only": 1}), 16),
    ],
    ids=["odd", "deep", "one source", "one row"],
)
def test_proofs_match_reference_tree(spark, tmp_path, rows, fan_out):
    manifest = Manifest.build(documents(spark, rows), tmp_path, fan_out=fan_out)
    actual = (
        manifest.proofs()
        .select("*", compute_root_from_proof("leaf", "proof"), proof_digest("proof"))
        .collect()
    )
    assert normalize_proof_rows(actual) == normalize_proof_rows(
        build_reference_proofs(rows, fan_out)
    )
    assert {row[5] for row in actual} == {manifest.root}
    assert all(
        row[6] == sha256(*(left + right for left, right in row.proof)) for row in actual
    )


@pytest.mark.parametrize("broadcast_limit", [scaling.BROADCAST_ROW_LIMIT, -1])
def test_audit_detects_changed_missing_and_added_rows(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scaling, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rows = [
        (doc_id, f"Text {doc_id}", "en", "web", 7) for doc_id in range(100, 140)
    ] + EDGE_CASE_ROWS
    Manifest.build(documents(spark, rows), tmp_path)
    # Synthetic changes: update 100 and 101, delete 102, and insert 900.
    changed_rows = [
        (100, "text 100", "en", "web", 7),
        (101, "Text 101", None, "web", 7),
        (900, "New", "en", "web", 3),
    ]
    modified_df = documents(spark, changed_rows + rows[3:])
    manifest = Manifest.load(spark, tmp_path)

    audit_rows = manifest.audit(modified_df).collect()

    assert normalize_proof_rows(audit_rows) == normalize_proof_rows(
        build_reference_proofs(rows)
    )
    assert {
        row.doc_id: row.folded_root is None for row in audit_rows if not row.verified
    } == {100: 0, 101: 0, 102: 1}
    assert rows_of(manifest.foreign_rows(modified_df), "doc_id") == [
        (100,),
        (101,),
        (900,),
    ]


def test_changes_since_returns_diff_between_manifests(spark, tmp_path):
    unchanged = [
        (1, "a", "en", "still", 1),
        (2, "b", "en", "web", 1),
        (3, "twice", "en", "web", 5),
    ]
    before = [
        *unchanged,
        unchanged[2],
        (4, "old", "en", "web", 3),
        (5, "moves", "en", "", 5),
        (None, "gone", "en", "lone", 4),
    ]
    after = [
        *unchanged,
        (4, "new", "en", "web", 3),
        (5, "moves", "en", None, 5),
        (0, None, None, "web", None),
    ]
    old_manifest, new_manifest = (
        Manifest.build(documents(spark, rows), tmp_path) for rows in (before, after)
    )

    assert rows_of(new_manifest.changes_since(old_manifest)) == [
        (None, 5, "added"),
        ("", 5, "removed"),
        ("lone", None, "removed"),
        ("web", 0, "added"),
        ("web", 3, "removed"),
        ("web", 4, "changed"),
    ]
    assert new_manifest.changes_since(new_manifest).count() == 0
    with pytest.raises(ValueError, match="different fields"):
        new_manifest.changes_since(replace(old_manifest, fields=["text"]))


def test_empty_input_builds_manifest_without_root(spark, tmp_path):
    manifest = Manifest.build(documents(spark, []), tmp_path)
    assert manifest.root is None
    assert manifest.audit(documents(spark, [(1, "text")])).count() == 0


def test_job_generates_proofs_for_all_sample_documents(spark, sample):
    rows = [tuple(row.values()) for row in read_input_rows(sample, "documents")]
    assert normalize_proof_rows(
        jobs.document_proofs(spark, sample).collect()
    ) == normalize_proof_rows(build_reference_proofs(rows))
