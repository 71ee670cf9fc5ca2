"""Test that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm import segment_search
from roadpulse.llm.divide_skip import InvertedLists
from roadpulse.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from roadpulse.llm.ragged import Ragged, sizes_to_offsets
from roadpulse.llm.shingles import Similarity
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, prose


@pytest.fixture
def tiny_segments(monkeypatch):
    """Lower the size limits so most similar pairs span segments and segments have multiple lanes."""
    monkeypatch.setattr(segment_search, "SEGMENT_SET_BITS", 2)
    monkeypatch.setattr(segment_search, "LANE_SHINGLES", 1000)


def extract_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs_brute_force(shingle_sets, threshold_percent=75):
    return [
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]


def generate_near_duplicates():
    """Generate chains and clusters of variants near the similarity threshold, plus texts sharing only a long prefix."""
    rng, texts = random.Random(0), []
    for cluster_id in range(12):
        variants = [prose(100 + cluster_id, rng.randrange(20, 150)).split()]
        for _ in range(24):
            words = list(variants[-1] if cluster_id % 2 else rng.choice(variants))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(3)] = prose(
                    rng.random(), rng.randrange(3)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{prose(50, 100)} {prose(200 + suffix_length, suffix_length)}"
        for suffix_length in range(10, 50)
    ]
    texts += [" ".join("abcdefgh"[:length]) for length in range(1, 9)] + ["A  B\nC"]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1),
    st.sets(st.integers(0, 30)),
    st.randoms(),
)
def test_divide_skip_finds_all_candidates_with_required_overlap(sets, query, rng):
    index = InvertedLists(
        Ragged(
            np.array([term for terms in sets for term in terms]),
            sizes_to_offsets(list(map(len, sets))),
        )
    )
    min_overlap = rng.randint(1, 8)
    required_overlaps = np.array([min_overlap + rng.randrange(3) for _ in sets])
    is_candidate = np.array([rng.random() < 0.8 for _ in sets])
    overlaps = enumerate(len(terms & query) for terms in sets)
    expected = [
        (set_id, overlap)
        for set_id, overlap in overlaps
        if is_candidate[set_id] and overlap >= required_overlaps[set_id]
    ]
    assert (
        list(index.search(np.array(list(query), int), required_overlaps, is_candidate))
        == expected
    )


def test_divide_skip_with_overlaps_large_enough_to_trigger_merge_skip():
    membership = np.random.default_rng(0).random((300, 900)) < np.linspace(0.02, 1, 900)
    index = InvertedLists(
        Ragged(np.nonzero(membership)[1], sizes_to_offsets(membership.sum(axis=1)))
    )
    overlaps = (membership & membership[0]).sum(axis=1)
    for min_overlap in (300, 320, overlaps[0]):
        matches = index.search(
            np.flatnonzero(membership[0]), np.full(300, min_overlap), np.ones(300, bool)
        )
        assert list(matches) == [
            (set_id, overlaps[set_id])
            for set_id in np.flatnonzero(overlaps >= min_overlap)
        ]


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(words=2, percent=50)], ids=str
)
def test_similar_pairs_and_equivalence_classes_match_brute_force(
    spark, tiny_segments, similarity
):
    rows = [*generate_near_duplicates(), (1, None), (2, " ")]
    shingle_sets = {
        doc_id: extract_shingles(text, similarity.words)
        for doc_id, text in sorted(rows, reverse=True)
    }
    class_ids = {
        shingles: doc_id for doc_id, shingles in shingle_sets.items() if shingles
    }
    result = jaccard_join(documents(spark, rows), similarity)
    expected_members = [
        (doc_id, len(shingles), class_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert sort_rows(result.members.collect()) == sort_rows(expected_members)
    expected_pairs = find_similar_pairs_brute_force(
        {doc_id: shingle_sets[doc_id] for doc_id in sorted(class_ids.values())},
        similarity.percent,
    )
    assert any(
        100 * n_shared == similarity.percent * n_union
        for _, _, n_shared, n_union in expected_pairs
    )
    assert sort_rows(result.links.collect()) == sort_rows(expected_pairs)


def test_groups_match_brute_force_connected_components(spark, tiny_segments):
    rows = generate_near_duplicates() + make_edge_case_rows() + [(None, prose(1, 70))]
    shingle_sets = dict(enumerate(extract_shingles(text) for _, text in rows))
    groups = {row_id: {row_id} for row_id in shingle_sets}
    for left_id, right_id, *_ in find_similar_pairs_brute_force(shingle_sets):
        groups.update(
            dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
        )
    min_doc_ids = [
        min({rows[member][0] for member in groups[row_id]} - {None}, default=None)
        for row_id in shingle_sets
    ]
    expected = [
        (rows[row_id][0], len(shingles), min_doc_ids[row_id])
        for row_id, shingles in shingle_sets.items()
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows, "n_shingles", "digest", "component_id")
    )
    assert sort_rows(groups_df.collect()) == sort_rows(expected)


def test_large_near_duplicate_group_deduplicates_to_one_row_with_few_probes(
    spark, tiny_segments, monkeypatch
):
    probe_counts = []
    original_links = segment_search.SegmentSearch.links

    def count_probes(search, visits, spanning):
        probe_counts.append(visits.count())
        return original_links(search, visits, spanning)

    monkeypatch.setattr(segment_search.SegmentSearch, "links", count_probes)
    near_duplicates = [
        (doc_id, f"{prose(7, 100)} own{doc_id}") for doc_id in range(10, 610)
    ]
    unrelated_rows = [
        (1, None),
        (2, ""),
        (None, prose(8, 30)),
        (None, prose(9, 30)),
        (3, prose(10, 30)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, (near_duplicates + unrelated_rows) * 2, "key", "row", "a.b")
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, *["extra"] * 3) for row in [near_duplicates[0], *unrelated_rows]
    )
    assert sum(probe_counts) <= 2 * len(near_duplicates)


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        Similarity(percent=0)
