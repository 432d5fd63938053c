"""Test product quantisation against a reference implementation using Python integers."""

import hashlib
from collections import Counter
from fractions import Fraction
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playledger.llm import hadamard, queries, sql
from playledger.llm.corpus import EMBEDDINGS
from playledger.llm.vector_codes import Codebooks, train_codebooks
from tests.llm.made_up import table, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_records, query_duckdb
from tests.support.files import write_tables

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def nearest_centroid(subvector, centroids):
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, c)), i)
        for i, c in enumerate(centroids)
    )


def is_valid_vector(vector):
    return vector is not None and None not in vector and all(map(isfinite, vector))


def reference_codes(rows, n_parts=16, n_entries=64):
    """Return ``(row, code, error)`` for each valid row, and the SHA-256 digest of the codebooks."""
    valid_rows = [r for r in rows if is_valid_vector(r[1])]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = -(-max(len(row[1]) for row in valid_rows) // n_parts)
    quantised = [
        [floor(256 * Fraction(x)) for x in row[1]] + [0] * n_parts * width
        for row in valid_rows
    ]
    assignments, components = [], []
    for offset in range(0, n_parts * width, width):
        subvectors = [vector[offset : offset + width] for vector in quantised]
        codebook = subvectors[:n_entries]
        for _ in range(2):
            codes = [
                nearest_centroid(subvector, codebook)[1] for subvector in subvectors
            ]
            clusters = [
                [v for v, code in zip(subvectors, codes) if code == i]
                for i in range(len(codebook))
            ]
            codebook = [
                [sum(dim) // len(c) for dim in zip(*c)] or old
                for c, old in zip(clusters, codebook)
            ]
        assignments.append(
            [nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
        components += [
            str(component) for centroid in codebook for component in centroid
        ]
    encoded = [
        (r, bytes(i for _, i in a), sum(e for e, _ in a))
        for r, a in zip(valid_rows, zip(*assignments))
    ]
    return encoded, hashlib.sha256(",".join(components).encode()).hexdigest()


@pytest.mark.parametrize("width", [1, 2, 4, 8, 32])
def test_hadamard_basis_is_orthogonal_and_sequency_ordered(width):
    basis = hadamard.transform(np.eye(width, dtype=np.int64)).T
    assert (basis @ basis.T == width * np.eye(width)).all()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(width))


@given(
    st.integers(1, 40),
    st.integers(1, 30),
    st.sampled_from([1, 300]),
    st.integers(0, 999),
)
def test_pruned_search_returns_first_nearest_centroid(width, n_entries, max_abs, seed):
    values = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (n_entries + 12, width)
    )
    centroids = values[:n_entries]
    subvectors = values[n_entries - 1 :]
    codes, errors = hadamard.nearest(subvectors, centroids)
    assert list(zip(errors, codes)) == [
        nearest_centroid(v, centroids.tolist()) for v in subvectors.tolist()
    ]


def test_query_matches_duckdb(spark, small):
    assert_rows_equal(
        queries.vector_codes(spark, small), query_duckdb(small, sql.VECTOR_CODES)
    )


def test_query_drops_invalid_vectors_and_groups_null_labels(spark, dice, tmp_path):
    vectors = [[dice.randint(-9, 9) / 1024 for _ in range(48)] for _ in range(100)]
    vectors += [vectors[0]] * 50 + [
        None,
        *([invalid] + [0.0] * 47 for invalid in (None, nan, inf, -inf)),
    ]
    ids = dice.sample(range(-50, 500), len(vectors))
    rows = [
        (vec_id, vector, dice.choice([None, 1, 1, 2]))
        for vec_id, vector in zip(ids, vectors)
    ]
    encoded, digest = reference_codes(rows)
    error_by_label = Counter()
    for (_, _, label), _, error in encoded:
        error_by_label[label] += error

    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    actual_df = queries.vector_codes(
        spark, write_tables(tmp_path, {EMBEDDINGS: records})
    )
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded
    ]
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize("extreme", [-5e-324, 4e6, 1e300])
def test_ragged_duplicate_and_extreme_vectors_match_reference(spark, dice, extreme):
    vectors = [
        [dice.uniform(-1, 1) for _ in range(dice.randint(0, 7))] for _ in range(40)
    ]
    rows = [(dice.choice([None, *range(5)]), vector, 0) for vector in vectors]
    rows += [(9, [extreme], 0), (9, [extreme / 3, 1.0], 0), *rows[:3]]
    input_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "code", "error", "place"
    )
    codebooks = train_codebooks(input_df, n_parts=3, n_entries=6)

    encoded, digest = reference_codes(rows, n_parts=3, n_entries=6)
    expected = [
        {"vec_id": r[0], "code": c, "error": e if e < 2**63 else None}
        for r, c, e in encoded
    ]
    assert codebooks.sha256 == digest
    assert_rows_equal(
        codebooks.encode(input_df).select("vec_id", "code", "error"), expected
    )


def test_saved_model_reconstructs_small_dataset_within_half_quantisation_step(
    spark, dice, tmp_path
):
    input_df = table(
        spark, [(i, [dice.gauss() for _ in range(16)], 0) for i in range(20)], SCHEMA
    )
    train_codebooks(input_df).save(spark, str(tmp_path))
    codebooks = Codebooks.load(spark, str(tmp_path))
    decoded = collect_records(codebooks.decode(codebooks.encode(input_df)))
    assert len(decoded) == 20 and {row["error"] for row in decoded} == {0}
    assert all(
        row["decoded"] == pytest.approx(row["embedding"], abs=1 / 512)
        for row in decoded
    )
    assert (
        codebooks.decode(spark.sql("SELECT binary(NULL) AS code")).first().decoded
        is None
    )


def test_returns_no_codes_without_valid_vectors(spark, tmp_path):
    assert queries.vector_codes(
        spark, write_tables(tmp_path, {EMBEDDINGS: []})
    ).isEmpty()
    invalid_df = table(spark, [(1, None, 0), (2, [nan], 0)], SCHEMA)
    assert train_codebooks(invalid_df).encode(invalid_df).isEmpty()
