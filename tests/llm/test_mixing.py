"""Test apportionment against a sequential reference implementation, and source mixing against its targets."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    table,
    split_words,
)
from tillsight.llm import mixing, presets, queries
from tillsight.llm.apportionment import (
    allocate_capped_shares,
    sainte_lague,
    shard_quotas,
)
from tillsight.llm.mixing import (
    MixConfig,
    mix_sources,
    sample_mixed_documents,
    named_weights,
)

VOTES_AND_CAPS = st.lists(
    st.tuples(st.integers(0, 50), st.integers(0, 30)), min_size=1, max_size=6
)


@settings(deadline=None)
@given(VOTES_AND_CAPS, st.integers(0, 80))
def test_sainte_lague_and_shard_quotas_match_sequential_allocation(parties, seats):
    votes = [Fraction(vote) for vote, _ in parties]
    caps = [cap for _, cap in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            party
            for party, vote in enumerate(votes)
            if vote and allocated[party] < caps[party]
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda party: votes[party] / (2 * allocated[party] + 1),
                )
            ] += 1
    assert sainte_lague(votes, caps, seats) == allocated
    quotas = shard_quotas(votes, caps, seats, 3)
    assert list(map(sum, quotas)) == allocated and min(map(min, quotas)) >= 0


def test_redistributes_excess_until_all_shares_are_within_caps():
    assert allocate_capped_shares(Fraction(120), [5, 2, 1], [20, 60, 500]) == [
        20,
        60,
        40,
    ]
    assert allocate_capped_shares(Fraction(120), [1, 0], [20, 500]) == [20, 0]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build documents for four sources of 1,000, 9,000, 6,000 and 4,000 words, in code point order of source name."""
    rng = random.Random(0)
    sources = ["Z"] * 10 + ["\uffff"] * 90 + ["😀"] * 60 + [None] * 40
    return [
        (doc_id, generate_text(rng, 100), source)
        for doc_id, source in enumerate(sources)
    ]


def test_meets_targets_in_whole_blocks_per_shard(spark, rows, many_partitions):
    mix = (
        mix_sources(documents(spark, rows), presets.DEFAULT_MIX_CONFIG)
        .toPandas()
        .fillna({"source": "null"})
    )
    by_source = mix.groupby("source")
    targets = {"Z": 2000, "\uffff": 40_000 / 3, "😀": 20_000 / 3, "null": 8000}
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, abs=5)
    for source, shard_totals in by_source.taken_by_shard.apply(
        lambda counts: np.sum(list(counts), axis=0)
    ).items():
        assert not (shard_totals % 10).any() and list(shard_totals) == pytest.approx(
            [targets[source] / 8] * 8, abs=15
        )
    assert (mix.taken_by_shard.map(sum) == mix.taken).all()
    assert (by_source.taken.max() - by_source.taken.min()).max() <= 100 and (
        mix.taken % 100 > 0
    ).sum() <= 4


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    def run_mix(df, config: MixConfig):
        return to_multiset(mix_sources(df, config).select("doc_id", "taken"))

    df = documents(spark, rows)
    reseeded = replace(presets.DEFAULT_MIX_CONFIG, seed=1)
    assert (
        run_mix(df.coalesce(1), presets.DEFAULT_MIX_CONFIG)
        == run_mix(df, presets.DEFAULT_MIX_CONFIG)
        != run_mix(df, reseeded)
    )


def test_sampling_repeats_or_drops_whole_documents(spark, rows):
    df = documents(spark, rows)
    mixed_df = sample_mixed_documents(
        df, MixConfig(named_weights({"Z": 1, "😀": 1}), share=0.25)
    )
    assert mixed_df.dtypes == df.dtypes
    row_counts = to_multiset(mixed_df.select("doc_id", "text", "source"))
    assert set(row_counts) <= set(rows)
    assert Counter((row[2], count) for row, count in row_counts.items()) == {
        ("Z", 2): 10,
        ("😀", 1): 30,
    }


def test_handles_edge_case_rows(spark):
    edge_rows = [
        (*row, [None, "", "a"][i % 3]) for i, row in enumerate(make_edge_case_rows())
    ] + [(50, "", "blank")]
    mix = mix_sources(documents(spark, edge_rows), presets.DEFAULT_MIX_CONFIG).collect()
    assert to_multiset(row[:2] for row in mix) == to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text, _ in edge_rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in mix)
    for source, target in {row.source: row.target for row in mix}.items():
        assert sum(row.taken for row in mix if row.source == source) == pytest.approx(
            target, abs=1
        )


def test_handles_empty_input_and_rejects_too_many_sources(spark, rows, monkeypatch):
    assert mix_sources(documents(spark, []), presets.DEFAULT_MIX_CONFIG).isEmpty()
    monkeypatch.setattr(mixing, "MOST_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        mix_sources(documents(spark, rows), presets.DEFAULT_MIX_CONFIG)


def test_query_samples_150_percent_of_corpus(spark, medium_data):
    mix = queries.source_mix(spark, medium_data).toPandas()
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in table(medium_data, "documents", "doc_id", "text")
    }
    assert (
        dict(zip(mix.doc_id, mix["size"])) == sizes
        and (mix.taken <= 2 * mix["size"]).all()
    )
    by_source = mix.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert list(by_source.taken.sum()) == pytest.approx(
        list(by_source.target.first()), rel=0.005
    )
    assert (by_source.source_size.first() == by_source["size"].sum()).all()
