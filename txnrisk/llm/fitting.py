"""Shared training utilities for the text classifiers: a holdout split, bounded sampling and an Adam optimiser."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.literals import collection_literal
from txnrisk.llm.batches import iter_chunks, sanitize_text
from txnrisk.sources.scratch import short_lived_staging, stage

FOLDS = 5
DOCUMENTS_PER_TASK = 500
STEPS_PER_PASS = 20

Parameters = dict[str, np.ndarray]


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the evaluation fold (one fifth of the corpus)."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def stratified_sample(
    df: DataFrame, key_col: str, size: int, stratum: str | None = None
) -> DataFrame:
    """Sample up to ``size`` distinct rows of a narrow table, balanced across the low-cardinality ``stratum`` column.

    Rows with the lowest hashes of ``key_col`` are selected, so the sample is deterministic across clusters. Hashes
    are uniform, so a threshold prefilter limits the shuffle to about twice as many rows as are needed.
    """
    group = F.col(stratum).cast("string") if stratum else F.lit("")
    key_hash = F.xxhash64(key_col)
    fractions = {
        name: (2 * size + 1_000) / count
        for name, count in df.groupBy(group).count().collect()
    }
    candidates = df.filter(
        key_hash / 2.0**64 + 0.5
        <= collection_literal(fractions, "map<string, double>")[group]
    ).distinct()
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(group).orderBy(key_hash, *df.columns)),
    )
    return ranked.orderBy("rank", *df.columns).limit(size).drop("rank")


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto a ``stratified_sample`` of (``doc_id``, ``label``) without shuffling unsampled documents."""
    sampled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )


@contextmanager
def training_chunks(
    sample: DataFrame, size: int, prepare: Callable[[pa.Array, list], Any]
) -> Iterator[DataFrame]:
    """Apply ``prepare`` to each chunk of untruncated texts and labels, and yield a DataFrame of the pickled results.

    ``sample`` holds at most ``size`` rows from ``join_sample_texts``. The chunks are cached on the executors for
    ``sum_over_chunks`` and can be reloaded from the shared staging directory.
    """

    def prepare_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        texts = sorted_group["text"].combine_chunks()
        labels = sorted_group["label"].to_pylist()
        return pa.table(
            {
                "chunk": [
                    cloudpickle.dumps(prepare(texts[rows], labels[rows]))
                    for rows in iter_chunks(texts)
                ]
            }
        )

    n_tasks = math.ceil(size / DOCUMENTS_PER_TASK)
    with short_lived_staging():
        staged = stage(
            sample.groupBy(F.pmod(F.hash("doc_id"), F.lit(n_tasks))).applyInArrow(
                prepare_group, "chunk binary"
            )
        )
        cached = staged.repartition(n_tasks).persist()
        try:
            yield cached
        finally:
            cached.unpersist()


def sum_over_chunks(
    chunks: DataFrame, map_fn: Callable[[Any], Parameters]
) -> Parameters:
    """Apply ``map_fn`` to each of the ``training_chunks`` and sum the arrays by name; empty if there are no chunks."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_chunks = (
            cloudpickle.loads(chunk.as_buffer())
            for batch in batches
            for chunk in batch["chunk"]
        )
        yield pa.record_batch(
            {
                "total": [
                    cloudpickle.dumps(_sum_parameters(map(map_fn, partition_chunks)))
                ]
            }
        )

    return _sum_parameters(
        cloudpickle.loads(row.total)
        for row in chunks.mapInArrow(sum_partition, "total binary").collect()
    )


def _sum_parameters(param_sets: Iterable[Parameters]) -> Parameters:
    total = {}
    for params in param_sets:
        total |= {name: total.get(name, 0) + value for name, value in params.items()}
    return total


def minimise(
    grad_fn: Callable[[Parameters], Parameters],
    init_params: Parameters,
    n_steps: int,
    rate: float,
) -> Parameters:
    """Run full-batch Adam (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""
    state = _run_adam_steps(
        grad_fn, _init_adam_state(init_params), _step_sizes(n_steps, rate)
    )
    return {name: value for name, (value, _, _) in state.items()}


def minimise_by_averaging(
    chunks: DataFrame,
    grad_fn: Callable[[Any, Parameters], Parameters],
    weight_fn: Callable[[Any], float],
    init_params: Parameters,
    n_steps: int,
    rate: float,
) -> Parameters:
    """Approximate ``minimise`` in a few passes using federated averaging (McMahan et al., 2017).

    Assumes the ``training_chunks`` are similarly distributed. In each pass, every chunk takes several local steps
    using ``grad_fn``, and the resulting optimiser states are averaged with weights from ``weight_fn``.
    """

    def run_local_steps(
        state: Parameters, rates: Iterable[float], chunk: Any
    ) -> Parameters:
        return {
            name: weight_fn(chunk) * arr
            for name, arr in _run_adam_steps(
                partial(grad_fn, chunk), state, rates
            ).items()
        }

    state = _init_adam_state(init_params)
    for rates in batched(_step_sizes(n_steps, rate), STEPS_PER_PASS):
        state = sum_over_chunks(chunks, partial(run_local_steps, state, rates))
    return {name: value for name, (value, _, _) in state.items()}


def _init_adam_state(params: Parameters) -> Parameters:
    """Stack each parameter with its first and second moment estimates, both initialised to zero."""
    return {
        name: np.stack([value, np.zeros_like(value), np.zeros_like(value)])
        for name, value in params.items()
    }


def _step_sizes(n_steps: int, rate: float) -> np.ndarray:
    step = np.arange(1, n_steps + 1)
    return (
        rate * (1 - (step - 1) / n_steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
    )


def _run_adam_steps(
    grad_fn: Callable[[Parameters], Parameters],
    state: Parameters,
    rates: Iterable[float],
) -> Parameters:
    state = {name: stacked.copy() for name, stacked in state.items()}
    for rate in rates:
        for name, grad in grad_fn(
            {name: stacked[0] for name, stacked in state.items()}
        ).items():
            value, first_moment, second_moment = state[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            value -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return state
