"""Tests for SimHash clustering against brute-force pairwise fingerprint comparison."""

import random

import pytest

from firstlight.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash_components,
    cluster_by_simhash,
)
from firstlight.session import staged
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_corpus_rows

UINT64_MODULUS = 2**64


def to_signed_int64(value: int) -> int:
    return value - UINT64_MODULUS if value >= UINT64_MODULUS // 2 else value


def flipped(rng: random.Random, value: int, n_bits: int, positions=range(64)) -> int:
    return value ^ sum(1 << position for position in rng.sample(positions, n_bits))


def test_corpus_clusters_match_brute_force(spark, generated):
    expected = brute_force.build_simhash_report(read_corpus_rows(generated))
    assert_same_rows(simhash_components(spark, generated), expected)


@pytest.mark.parametrize("distance", [1, 4, 5])
def test_linking_preserves_components_and_limits_edges_in_dense_clusters(
    spark, distance
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = {
        flipped(rng, centre, rng.choice([distance, distance + 1])) for centre in centres
    }
    dense_cluster = {
        flipped(rng, centres[0], rng.randrange(6), range(26, 38)) for _ in range(900)
    }
    values = {*centres, *neighbours, *dense_cluster}
    fingerprints_df = make_dataframe(
        spark, "fingerprint BIGINT", [(to_signed_int64(value),) for value in values]
    )
    edges = set(
        link_similar_fingerprints(
            fingerprints_df, distance, staged, cell_size=16
        ).collect()
    )

    components = {value: {value} for value in values}
    for src, dst in edges:
        left = components[src % UINT64_MODULUS]
        right = components[dst % UINT64_MODULUS]
        if left is not right:
            components |= dict.fromkeys(left | right, left | right)
    actual = {value: min(component) for value, component in components.items()}
    assert actual == brute_force.find_connected_components(values, distance)
    assert len(edges) < 8 * len(values)


def test_edge_case_rows_have_expected_fingerprints_and_component_ids(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "Two WORDS"),
        (2, "two\nwords"),
        (3, "two wordsÉ"),
        (4, "a b c d e"),
    ]
    component_id_by_text = {
        None: 9001,
        "": 9001,
        EDGE_CASE_ROWS[2][1]: 9001,
        "two\nwords": 1,
    }
    expected = [
        (
            doc_id,
            to_signed_int64(brute_force.fingerprint(text)),
            component_id_by_text.get(text, doc_id),
        )
        for doc_id, text in rows
    ]
    clusters_df = cluster_by_simhash(documents(spark, rows))
    assert_same_rows(
        clusters_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(8, 3000)
    rows = [
        (5, text),
        (4, f"{text} more"),
        (None, text),
        (7, "alone"),
        (7, "alone"),
        (8, None),
        (9, ""),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "row"),
        [(4, "extra"), (7, "extra"), (8, "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_rejects_max_distance_requiring_too_many_anchors(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_similar_fingerprints(
            make_dataframe(spark, "fingerprint BIGINT", []), 12, staged
        )
