"""An n-gram language model with Katz backoff (Katz, 1987), over every n-gram of a corpus.

For a history h, its shorter form h' and a token w:

    P(w | h) = kept(count(h, w)) / total(h)    if (h, w) was seen
             = weight(h) * P(w | h')           otherwise

`kept` is the Good-Turing discounted count, and `weight` is whatever makes the probabilities after
h add up to exactly 1. What the unigrams give up is the probability of an unknown word. The counts
and histories of each order are sharded tables, which are neither pruned nor broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import pack
from tickloom.llm.sharded import (
    ENTRY_COLUMNS,
    LookupRequest,
    Block,
    KeyExtractor,
    TableLayout,
    ShardedTable,
    Values,
    look_up,
    map_blocks,
    merge_partial_sums,
)
from tickloom.llm.vocabulary import (
    DOCUMENT_COLUMNS,
    RUN_COLUMNS,
    TokenRuns,
    Vocabulary,
    to_list_array,
    training_tokens,
    tokenize_into_blocks,
)
from tickloom.llm.workspace import bulk_writes
from tickloom.scratch import MaterializedResult, materialize, store

_TOTAL, _LOG_WEIGHT = 0, 1
_PER_DOCUMENT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


@dataclass(frozen=True)
class Discounts:
    """`freed[r]` is what an n-gram seen r times gives up. Counts beyond the end give up nothing."""

    freed: np.ndarray

    @classmethod
    def good_turing(cls, spectrum: np.ndarray) -> Discounts:
        """Katz's discounts, from the number `spectrum[r]` of n-grams that were seen r times.

        They are valid only where those numbers fall smoothly, so the largest discounted count is
        lowered until they do. If none is left, as in a tiny corpus, small counts give up a half.
        """
        for limit in range(len(spectrum) - 2, 1, -1):
            counts = np.arange(1, limit + 1)
            seen = spectrum[1 : limit + 1]
            if (
                seen.all()
                and (reliable := (limit + 1) * spectrum[limit + 1] / seen[0]) < 1
            ):
                turing = (counts + 1) * spectrum[2 : limit + 2] / seen
                freed = (counts - turing) / (1 - reliable)
                if ((0 < freed) & (freed < counts)).all():
                    return cls(np.pad(freed, 1))
        return cls(np.pad(np.full(len(spectrum) - 2, 0.5), 1))

    def of(self, counts: np.ndarray) -> np.ndarray:
        return self.freed.take(counts.astype(np.int64), mode="clip")


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order.

    `histories` holds the total and log10 weight of each history. For unigrams, whose only history
    is the empty one, it is just that pair.
    """

    counts: ShardedTable
    discounts: Discounts
    histories: ShardedTable | tuple[float, float]

    def ask_history(self, column: int, keys_of: KeyExtractor) -> LookupRequest | float:
        if isinstance(self.histories, ShardedTable):
            return LookupRequest(self.histories, column, keys_of)
        return self.histories[column]


@dataclass(frozen=True)
class KatzModel:
    """`levels[n - 1]` has the n-grams. The tables stay in the shared folder for the application."""

    vocabulary: Vocabulary
    levels: list[NgramLevel]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score (doc_id, text) rows with integer ids.

        Returns doc_id, n_tokens (words and one end mark), n_known (those seen in training),
        base_score (log10 probability by smoothed unigram counts) and score (that by this model).

        A null or blank text is just the end mark. Null ids and repeated rows are scored like any
        other. Other columns are ignored, and an empty table gives no rows.
        """
        with bulk_writes(docs.sparkSession):
            blocks = tokenize_into_blocks(docs, is_training=False)
            corpus = self.vocabulary.encode(blocks, history=len(self.levels) - 1)
            blocks.discard()
            return self.score_encoded(corpus, blocks.metrics["tokens"])

    def score_encoded(self, corpus: MaterializedResult, tokens: int) -> DataFrame:
        """Like `score`, for that many `tokens` as the vocabulary encodes them. They are used up."""
        scored = self._back_off(corpus, tokens, len(self.levels))
        return scored.frame.select(
            F.inline(F.arrays_zip(*_PER_DOCUMENT_COLUMNS, "score"))
        )

    def _back_off(
        self, pending: MaterializedResult, tokens: int, n: int
    ) -> MaterializedResult:
        """Score the pending tokens whose n-gram was seen, and pass the rest to the order below."""
        level = self.levels[n - 1]
        order = len(self.levels)
        width = self.vocabulary.id_bytes
        discounts = level.discounts
        unknown = 10 ** level.histories[_LOG_WEIGHT] if n == 1 else 1.0

        def grams(count: int, skip: int = 0) -> KeyExtractor:
            return lambda block: TokenRuns.read(block, width, order - 1).grams(
                count, skip
            )

        def add_scores(
            block: Block, counts: Values, totals: Values, weights: Values
        ) -> pa.Table:
            runs = TokenRuns.read(block, width, order - 1)
            unseen = counts == 0
            kept = counts - discounts.of(counts)
            logs = np.log10(
                np.divide(kept, totals, np.full(len(kept), unknown), where=~unseen)
            )
            scores = runs.doc_sums(logs + weights, len(block["doc_id"][0]))
            if n < order:
                scores += block["score"][0].values.to_numpy()
            carried = {name: block[name] for name in ("block", *_PER_DOCUMENT_COLUMNS)}
            return pa.table(
                carried | {"score": to_list_array(scores)} | runs.only(unseen).columns()
            )

        asks = [
            LookupRequest(level.counts, 0, grams(n)),
            level.ask_history(_TOTAL, grams(n - 1, skip=1)),
            (
                self.levels[n].ask_history(_LOG_WEIGHT, grams(n, skip=1))
                if n < order
                else 0.0
            ),
        ]
        columns = f"{DOCUMENT_COLUMNS}, score array<double>, {RUN_COLUMNS}"
        unseen = look_up(pending.frame, tokens, asks, add_scores, columns)
        pending.discard()
        return self._back_off(unseen, tokens, n - 1) if n > 1 else unseen


def fit_katz(docs: DataFrame, order: int = 2, discount_limit: int = 5) -> KatzModel:
    """Count all n-grams up to `order` in (doc_id, text) rows, discounting up to `discount_limit`.

    Texts are split as in `KatzModel.score`, and repeated rows count as often as they occur. A
    history that frees nothing, because all its n-grams are frequent, has one added to its total,
    so that no token is ever impossible. After an empty table every token is unknown, and certain.
    """
    with bulk_writes(docs.sparkSession):
        model, corpus = _fit(
            tokenize_into_blocks(docs, is_training=True), order, discount_limit
        )
    corpus.discard()
    return model


def fit_and_score(
    docs: DataFrame, is_training: Column, order: int = 2, discount_limit: int = 5
) -> tuple[KatzModel, DataFrame]:
    """`fit_katz` on some of `docs` and the scores of all, with one pass over their texts."""
    with bulk_writes(docs.sparkSession):
        blocks = tokenize_into_blocks(docs, is_training)
        model, corpus = _fit(blocks, order, discount_limit)
        return model, model.score_encoded(corpus, blocks.metrics["tokens"])


def _fit(
    blocks: MaterializedResult, order: int, discount_limit: int
) -> tuple[KatzModel, MaterializedResult]:
    vocabulary = Vocabulary.count(blocks)
    corpus = vocabulary.encode(blocks, history=order - 1)
    blocks.discard()
    levels: list[NgramLevel] = []
    for n in range(1, order + 1):
        counts = _count_ngrams(corpus.frame, vocabulary, n, order)
        spectrum = _compute_counts_of_counts(counts, discount_limit + 2)
        discounts = Discounts.good_turing(spectrum)
        if levels:
            histories = _compute_backoff_weights(
                counts, discounts, levels[-1], vocabulary
            )
        else:
            freed = spectrum @ discounts.of(np.arange(len(spectrum)))
            total = vocabulary.tokens + (not freed)
            histories = (total, math.log10((freed or 1) / total))
        levels.append(NgramLevel(counts, discounts, histories))
    return KatzModel(vocabulary, levels), corpus


def _count_ngrams(
    corpus: DataFrame, vocabulary: Vocabulary, n: int, order: int
) -> ShardedTable:
    width = vocabulary.id_bytes
    layout = TableLayout(vocabulary.table.layout.shards, n * width)

    def count_grams(block: Block) -> pa.Table:
        grams = (
            TokenRuns.read(block, width, order - 1)
            .grams(n)
            .compress(training_tokens(block), axis=0)
        )
        return layout.partial_sums(grams, np.ones((len(grams), 1)))

    if n == 1:
        partial = vocabulary.counts_by_id(layout)
    else:
        partial = map_blocks(corpus, count_grams, ENTRY_COLUMNS)
    return ShardedTable(materialize(merge_partial_sums(partial, layout)), layout)


def _compute_counts_of_counts(counts: ShardedTable, length: int) -> np.ndarray:
    """How many n-grams have each count below `length`."""
    layout = counts.layout

    def tally(shard: Block) -> pa.Table:
        capped = np.minimum(layout.values(shard).ravel(), length).astype(np.int64)
        return pa.table(
            {"spectrum": to_list_array(np.bincount(capped, minlength=length))}
        )

    partial = map_blocks(counts.rows, tally, "spectrum array<long>")
    sums = partial.agg(
        *(F.sum(F.col("spectrum")[count]) for count in range(length))
    ).first()
    return np.array([each or 0 for each in sums])


def _compute_backoff_weights(
    counts: ShardedTable,
    discounts: Discounts,
    lower: NgramLevel,
    vocabulary: Vocabulary,
) -> ShardedTable:
    """weight(h) = the share that h frees / the share that h' gives to tokens not seen after h."""
    grams = counts.layout
    width = vocabulary.id_bytes
    lower_discounts = lower.discounts
    summed = TableLayout(grams.shards, grams.key_bytes - width, columns=3)

    def by_history(shard: Block, shorter: np.ndarray) -> pa.Table:
        own = grams.values(shard)
        values = np.column_stack(
            [own, discounts.of(own), shorter - lower_discounts.of(shorter)]
        )
        return summed.partial_sums(grams.keys(shard, drop=width), values)

    def weigh(shard: Block, lower_totals: Values) -> pa.Table:
        totals, freed, covered = summed.values(shard).T
        totals = totals + (freed == 0)
        freed = freed + (freed == 0)
        weights = freed / totals * lower_totals / (lower_totals - covered)
        values = pack(np.column_stack([totals, np.log10(weights)]))
        return pa.table(
            {"shard": shard["block"], "keys": shard["keys"], "values": values}
        )

    def for_shards(
        rows: DataFrame, ask: LookupRequest | float, finish: Callable[..., pa.Table]
    ) -> MaterializedResult:
        blocks = rows.withColumnRenamed("shard", "block")
        return look_up(blocks, vocabulary.tokens, [ask], finish, ENTRY_COLUMNS)

    shorter_counts = LookupRequest(
        lower.counts, 0, lambda shard: grams.keys(shard, skip=width)
    )
    partial = for_shards(counts.rows, shorter_counts, by_history)
    sums = store(merge_partial_sums(partial.frame, summed))
    partial.discard()
    shorter_totals = lower.ask_history(
        _TOTAL, lambda shard: summed.keys(shard, skip=width)
    )
    weighed = for_shards(sums.frame, shorter_totals, weigh)
    sums.discard()
    return ShardedTable(
        weighed.frame, TableLayout(summed.shards, summed.key_bytes, columns=2)
    )
