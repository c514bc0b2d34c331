"""Mixing sources to target weights, by apportioning blocks of equally many tokens.

The documents of a source are shuffled by a seed and laid end to end in a ring, which is read in blocks. The blocks
of the mix go to the sources by the Sainte-Laguë method, which gives every shard a whole quota of each. A source
then supplies its quotas from consecutive blocks, starting at a seeded one. So no token is taken twice before all
have been taken once, and only the documents at the ends of the run are taken in part.

Only sizes are shuffled, in ranges that split a large source over many tasks. One row per source is collected.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.apportionment import allocate_capped_shares, shard_quotas
from tillsight.llm.documents import row_key, valid_text
from tillsight.operators.frames import create_literal_frame
from tillsight.operators.ordering import with_running_totals
from tillsight.sources.scratch import materialize_to_storage

MOST_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_BLOCKS_PER_SOURCE = 200
_QUOTA_SCHEMA = "source string, source_size long, words_before long, target double, quotas array<long>, borders array<long>"

Weights = Callable[[Sequence[str | None]], Sequence[float]]


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Weights:
    """Weights by the name of the source."""
    return lambda sources: [weights.get(source, default) for source in sources]


def repeating_weights(*pattern: float) -> Weights:
    """Weights that repeat over the sources, in the order of their code points and with null last."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


@dataclass(frozen=True)
class MixConfig:
    """A mix of `share` times the corpus's words, in which no source is taken more than `max_epochs` times.

    Blocks hold `block_tokens` words, or fewer if the smallest target would otherwise be missed by half a percent.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: float = 2.0
    block_tokens: int = 2048
    shards: int = 8
    seed: int = 0


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _sampling_order(recipe: MixConfig) -> Column:
    """What orders a document in its source's ring."""
    key = row_key(_source())
    return struct(xxhash64(lit(recipe.seed), key).alias("lot"), key).alias("turn")


def _join_on_source(frame: DataFrame, per_source: DataFrame) -> DataFrame:
    named = broadcast(per_source.withColumnRenamed("source", "name"))
    return frame.join(named, col("source").eqNullSafe(col("name")))


def compute_source_quotas(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """From rows of ``source`` and ``size``, one row per source with its target and its blocks in each shard.

    ``borders`` are the words of the source's ring at which its shards start, and then where the last one ends.
    """
    totals = (
        sizes.groupBy("source").agg(F.sum("size")).limit(MOST_SOURCES + 1).collect()
    )
    if len(totals) > MOST_SOURCES:
        raise ValueError(
            f"A mix takes at most {MOST_SOURCES} sources; group them first."
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    sources = [row[0] for row in totals]
    words = [row[1] for row in totals]
    weights = [Fraction(weight) for weight in recipe.weights(sources)]
    if min(weights, default=0) < 0:
        raise ValueError("Weights must not be negative.")

    caps = [Fraction(recipe.max_epochs) * size for size in words]
    targets = allocate_capped_shares(Fraction(recipe.share) * sum(words), weights, caps)
    block = max(
        1,
        min(
            recipe.block_tokens,
            min(filter(None, targets), default=0) // _MIN_BLOCKS_PER_SOURCE,
        ),
    )
    quotas = shard_quotas(
        targets,
        [cap // block for cap in caps],
        round(sum(targets) / block),
        recipe.shards,
    )
    borders = []
    for source, size, blocks in zip(sources, words, quotas):
        first = random.Random(f"{recipe.seed} {source!r}").randrange(
            math.ceil(size / block) or 1
        )
        borders.append([block * count for count in accumulate(blocks, initial=first)])
    rows = zip(
        sources,
        words,
        accumulate(words, initial=0),
        map(float, targets),
        quotas,
        borders,
    )
    return create_literal_frame(sizes.sparkSession, rows, _QUOTA_SCHEMA).withColumn(
        "block_tokens", lit(block)
    )


def _compute_document_offsets(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each document's ``size`` and its ``start`` in its ring, in words, beside its source's quotas."""
    size = regexp_count(valid_text(), lit(_WORD_PATTERN)).cast("bigint").alias("size")
    sizes = materialize_to_storage(
        documents.select(
            _sampling_order(recipe),
            _source(),
            size,
            monotonically_increasing_id().alias("row_no"),
        )
    )
    in_order = with_running_totals(
        sizes, [col("source").asc_nulls_last(), "turn", "row_no"], ["size"]
    )
    placed = _join_on_source(in_order, compute_source_quotas(sizes, recipe))
    return placed.withColumn(
        "start", col("running_size") - col("size") - col("words_before")
    )


def _shard_epoch_and_offset(shard: Column | int) -> tuple[Column, Column]:
    """The whole laps of the ring, and the further words, that have been read when a shard starts."""
    read = col("borders")[shard]
    ring = greatest("source_size", lit(1))
    return call_function("div", read, ring), read % ring


def _words_consumed_before(shard: Column | int) -> Column:
    """How many of a document's words have gone by when a shard starts, repeats counted."""
    laps, further = _shard_epoch_and_offset(shard)
    return laps * col("size") + least(greatest(further - col("start"), lit(0)), "size")


def mix_sources(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per document, with the words that the mix takes of it in all (``taken``) and in each shard.

    It also has the document's ``size`` in words, and its ``source`` with that one's ``source_size`` and ``target``.
    A null source is a source of its own. A null or blank text has size 0, and nothing of it is taken. Rows that
    repeat or lack an id count one by one, and no rows give no rows. Reruns agree, whatever the partitioning.
    """
    return _compute_document_offsets(documents, recipe).select(
        *("turn.key.doc_id", "size", "source_size", "target"),
        (_words_consumed_before(recipe.shards) - _words_consumed_before(0)).alias(
            "taken"
        ),
        transform(
            "quotas",
            lambda _, shard: _words_consumed_before(shard + 1)
            - _words_consumed_before(shard),
        ).alias("taken_by_shard"),
        "source",
    )


def sample_mixed_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix as whole documents with all their columns, each as often as its middle is taken.

    It is enough to know the two documents at which each source's run starts and ends, so no text is shuffled at
    any size. Repeated rows fare like the first of them, and a text without words is left out.
    """
    (first_lap, start), (last_lap, end) = _shard_epoch_and_offset(
        0
    ), _shard_epoch_and_offset(recipe.shards)
    middle = col("start") + col("size") / 2
    turn = col("turn")
    runs = (
        _compute_document_offsets(documents, recipe)
        .groupBy("source")
        .agg(
            F.max(last_lap - first_lap).alias("laps"),
            F.max(when(middle < start, turn)).alias("before_start"),
            F.max(when(middle < end, turn)).alias("before_end"),
        )
    )
    worded = documents.filter(valid_text().rlike(_WORD_PATTERN)).select(
        struct("*").alias("row"), _source(), _sampling_order(recipe)
    )
    reached, skipped = (
        when(turn <= col(last), 1).otherwise(0)
        for last in ("before_end", "before_start")
    )
    copies = array_repeat(lit(0), (col("laps") + reached - skipped).cast("int"))
    return (
        _join_on_source(worded, runs)
        .withColumn("copy", explode(copies))
        .select("row.*")
    )
