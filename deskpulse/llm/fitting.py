"""Training utilities shared by the classifiers: bounded sampling of labelled texts and an Adam optimiser."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.corpus import text_or_empty
from deskpulse.sources.workspace import materialize, temporary_scratch

_CLASSES = (0, 1)


@dataclass(frozen=True)
class Sample:
    """Deterministically shuffled texts. `weights` sum to 1 and restore the class proportions of the full label set."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    details: pa.Array


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    most_documents: int,
    most_bytes: int,
    details_column: str | None = None,
) -> Sample:
    """Collect a stratified sample of whole texts whose `label` is 0 or 1.

    Each class is limited to half of `most_documents` and of `most_bytes`. Sampling is hash-based, so it doesn't depend
    on row order or partitioning. Texts are deduplicated within each class, and rows with a null id or any other label
    are skipped. `details_column` names an extra column of `labels` to include.
    """
    details = F.col(details_column) if details_column else F.lit(0)
    labels = labels.select(
        "doc_id", F.col("label").cast("int"), details.alias("details")
    ).dropna(subset="doc_id")
    negative, positive = (
        labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_documents // 2)
        for label in _CLASSES
    )
    candidates = (
        documents.select("doc_id", text_or_empty())
        .join(F.broadcast(negative.union(positive)), "doc_id")
        .select(
            "label",
            F.xxhash64("text").alias("draw"),
            F.octet_length("text").alias("size"),
            "text",
            "details",
        )
        .where(F.col("size") <= most_bytes // 2)
        .groupBy("label", "draw", "size", "text")
        .agg(F.max("details").alias("details"))
    )
    with temporary_scratch(documents.sparkSession):
        candidates = materialize(candidates, "labelled")
        sizes = (
            candidates.drop("text", "details")
            .orderBy("draw", "label")
            .limit(most_documents)
            .toArrow()
            .to_pandas()
        )
        within_budget = sizes[
            sizes.groupby("label")["size"].cumsum() <= most_bytes // 2
        ]
        is_sampled = F.lit(False)
        for label, max_hash in within_budget.groupby("label")["draw"].max().items():
            is_sampled |= (F.col("label") == label) & (F.col("draw") <= max_hash)
        table = (
            candidates.where(is_sampled)
            .toArrow()
            .sort_by([("draw", "ascending"), ("label", "ascending")])
        )

    # Shuffle the rows: the classes have different hash cutoffs, so in hash order the last rows would share one class.
    table = table.take(np.random.default_rng(0).permutation(len(table)))
    classes = table["label"].to_numpy()
    class_totals = np.array(
        labels.select(
            *(F.count_if(F.col("label") == label) for label in _CLASSES)
        ).first()
    )
    weights = class_totals[classes] / np.bincount(classes, minlength=2)[classes]
    weights /= max(weights.sum(), 1)
    return Sample(
        table["text"].combine_chunks(),
        classes,
        weights,
        table["details"].combine_chunks(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[int], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Minimise a loss with Adam, updating `parameters` in place.

    `grad_fn` is called with the step index. The learning rate decays linearly from `rate` to zero.
    """
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(n_steps):
        step_size = (
            rate
            * (1 - step / n_steps)
            * np.sqrt(1 - 0.999 ** (step + 1))
            / (1 - 0.9 ** (step + 1))
        )
        for param, m, v, grad in zip(
            parameters, first_moments, second_moments, grad_fn(step), strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-12)
