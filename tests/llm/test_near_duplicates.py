"""Test set sketches, connected components and near-duplicate detection against exact pairwise set comparison."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    table,
    split_words,
)
from tillsight.llm import queries
from tillsight.llm.components import connected_components
from tillsight.llm.near_duplicates import find_near_duplicates
from tillsight.llm.set_sketch import (
    JointLikelihood,
    SetSketcher,
    merge_sketches,
    shingle_hashes,
    shingle_set,
)
from tillsight.llm.similarity_tiles import SimilarityConfig
from tillsight.operators.frames import create_literal_frame

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(rows: list[tuple], width: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text, width) for _, text in rows]
    postings = defaultdict(list)
    for i, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles:
            postings[shingle].append(i)
    labels = list(range(len(rows)))
    for (a, b), overlap in Counter(
        pair for indices in postings.values() for pair in combinations(indices, 2)
    ).items():
        if (
            100 * overlap
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (rows[i][0], len(shingle_sets[i]), rows[labels[i]][0], labels[i] == i)
        for i in range(len(rows))
    ]


def assert_matches_expected_groups(
    spark, rows: list[tuple], config: SimilarityConfig
) -> None:
    actual_df = find_near_duplicates(documents(spark, rows), config).drop("key")
    assert to_multiset(actual_df) == to_multiset(
        expected_groups(rows, config.shingle_words)
    )


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS[1:], "a b a b a b a b A B"])
def test_shingles_and_hashes_match_reference(text):
    assert shingle_set(text.encode(), 4) == {
        " ".join(words).encode() for words in shingles(text, 4)
    }
    assert len(shingle_hashes(text.encode(), 4)) == len(shingles(text, 4))


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    sketch = SetSketcher(64).sketch
    assert (
        merge_sketches(sketch(elements[:3000]), sketch(elements[2000:]))
        == sketch(elements)
    ).all()
    assert (
        merge_sketches(sketch(elements), sketch(elements[:0])) == sketch(elements)
    ).all()


@pytest.mark.parametrize(
    ("shared", "left", "right"), [(80, 10, 10), (4, 1, 0), (30, 50, 20), (400, 100, 0)]
)
def test_jaccard_estimate_is_accurate_with_no_false_negatives_at_threshold(
    shared, left, right
):
    sets = np.random.default_rng(1).integers(
        2**64, size=(2000, shared + left + right), dtype=np.uint64
    )
    sketch = SetSketcher(200).sketch
    jaccard = shared / (shared + left + right)
    sketches = [
        np.array([sketch(row) for row in side])
        for side in (sets[:, : left + shared], sets[:, left:])
    ]
    likelihood = JointLikelihood(
        *sketches, np.full(2000, shared + left), np.full(2000, shared + right)
    )
    assert likelihood.estimate().mean() == pytest.approx(jaccard, abs=0.01)
    assert likelihood.estimate().std() < 0.04
    assert (likelihood.may_reach(0.8) == (jaccard >= 0.8)).all()
    assert (
        jaccard < 0.8
        or (sketches[0] == sketches[1])
        .reshape(2000, 40, 5)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    components = connected_components(
        create_literal_frame(spark, edges, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 999], 100
    )
    assert collect_by_key(components.rows, "node", "component") == expected


def test_handles_edge_case_rows_and_pairs_near_threshold(spark):
    rows = make_edge_case_rows(long_words=30_000)
    rows += [
        (30, dict(rows)[20].upper() + " more"),
        (31, "two\twords"),
        (32, "É a b c d"),
        (33, "é a b c d"),
    ]
    rows += [
        (40, "q r s t u v w x"),
        (41, "q r s t u v w"),
        (42, "f g h i j k l"),
        (43, "f g h i j k"),
    ]
    assert_matches_expected_groups(spark, rows, SimilarityConfig(shingle_words=4))


def test_handles_large_cluster_and_shared_passage_with_small_tiles(
    spark, nothing_is_small
):
    rng = random.Random(3)
    original = generate_text(rng, 120).split()
    passage = generate_text(rng, 60)

    def make_near_duplicate(num_edits: int) -> str:
        edit_positions = rng.sample(range(len(original)), num_edits)
        return " ".join(
            "changed" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    texts = [make_near_duplicate(rng.randint(1, 6)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)]
    texts += [generate_text(rng, 30) for _ in range(100)]
    rng.shuffle(texts)
    assert_matches_expected_groups(
        spark, list(enumerate(texts)), SimilarityConfig(tile_load=2000)
    )


def test_handles_empty_input(spark):
    assert_matches_expected_groups(spark, [], SimilarityConfig())


def test_query_matches_reference_groups_on_full_table(spark, medium_data):
    rows = table(medium_data, "documents", "doc_id", "text")
    assert to_multiset(
        queries.near_duplicate_groups(spark, medium_data)
    ) == to_multiset(expected_groups(rows, 4))
