"""A toxicity classifier trained to be invariant to identity terms.

The model is a sparse logistic regression on words and stems, with counterfactual logit pairing
(Garg et al., 2019): swapping the identity terms in a labelled sentence should not change its score.
A text gets the maximum score of its passages, so surrounding clean text cannot dilute abuse.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentframe.llm.corpus import sanitize_text
from rentframe.llm.identity_terms import IDENTITY_GROUPS, generate_counterfactual_pairs
from rentframe.llm.kernels.ragged import ragged_to_arrow, factorize_keys, run_offsets
from rentframe.llm.kernels.terms import CueOccurrences, document_frequencies
from rentframe.llm.kernels.words import bounded_batches
from rentframe.runtime import materialise_as_table

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
WINDOW_WORDS = 128
BATCH_BYTES = 4 << 20

# A term is selected as a cue if its association with toxic texts passes a G-test at the 0.1% level.
_MIN_G_STATISTIC = 10.83
_REG_PARAM = 0.06
_L1_RATIO = 0.5
_ITERATIONS = 50
_ROWS_PER_TASK = 10_000
_EXAMPLES_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with one weight per cue (a term indicating toxicity) and an intercept.

    Each text is scored as a whole and in overlapping windows of at least ``window_words`` words.
    """

    weights: dict[str, float]
    intercept: float
    window_words: int = WINDOW_WORDS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

        The score depends only on the text. Null and empty texts score the same as any text without
        cues. Long texts are not truncated, duplicate rows are kept, and empty input returns an
        empty DataFrame.
        """
        return docs.select("doc_id", self._score().alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose ``score`` is below ``threshold``, including duplicates."""
        return docs.filter(self._score() < threshold)

    def _score(self) -> Column:
        cues = pa.array(list(self.weights), pa.string())
        intercept = self.intercept
        weights = np.array(list(self.weights.values()))
        window_words = self.window_words

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            logits = [np.zeros(0)]
            for batch in bounded_batches(
                [pa.record_batch({"text": texts})], BATCH_BYTES
            ):
                occurrences = CueOccurrences(batch["text"], cues)
                logits.append(
                    intercept + occurrences.highest_sums(weights, window_words)
                )
            return pa.array(np.exp(-np.logaddexp(0, -np.concatenate(logits))))

        return predict_probability(sanitize_text())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing_weight: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are used, sampled by a hash of the id. ``pairing_weight`` is the
    total weight of the counterfactual pairs relative to the examples; 0 disables pairing.
    The corpus is scanned once to select the examples.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Documents with
    duplicate ids each count as an example. With no examples, every text scores 0.5.
    """
    sampled_labels = materialise_as_table(
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("double(max(toxic)) AS label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    examples = materialise_as_table(texts.join(F.broadcast(sampled_labels), "doc_id"))
    cues, precision = (
        column.combine_chunks() for column in _select_features(examples).columns
    )
    # Scale down low-precision cues so reliable ones are penalised less (Wang and Manning, 2012).
    scale = np.append(precision.to_numpy() ** 2, 1)

    # Materialise each step: two Python operators in one stage would double the workers per executor.
    pairs = materialise_as_table(
        generate_counterfactual_pairs(examples, identity_groups)
    )
    labelled = materialise_as_table(_labelled_vectors(examples, cues, scale))
    differences = materialise_as_table(_difference_vectors(pairs, cues, scale))
    *weights, intercept = (
        scale * _fit(labelled, differences, len(scale), pairing_weight)
    ).tolist()
    return ToxicityModel(
        {cue: w for cue, w in zip(cues.to_pylist(), weights) if w}, intercept
    )


def _select_features(examples: DataFrame) -> pa.Table:
    """Return all terms significantly associated with toxic texts, with their smoothed precision."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            yield from document_frequencies(
                batch["text"], batch["label"].to_numpy() > 0
            )

    toxic, clean = F.col("toxic"), F.col("clean")
    totals = examples.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    total_toxic, total_clean = map(F.lit, totals)
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(total_toxic - toxic, total_clean - clean)
        - _log_likelihood(total_toxic, total_clean)
    )
    return (
        examples.mapInArrow(
            count_frequencies, "term string, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic * total_clean > clean * total_toxic)
            & (g_statistic >= _MIN_G_STATISTIC)
        )
        .orderBy(g_statistic.desc(), "term")
        .select("term", toxic / (toxic + clean + 2))
        .toArrow()
    )


def _log_likelihood(ones: Column, zeros: Column) -> Column:
    return sum(
        F.when(n > 0, n * F.ln(n / (ones + zeros))).otherwise(0) for n in (ones, zeros)
    )


def _labelled_vectors(
    examples: DataFrame, cues: pa.Array, scale: np.ndarray
) -> DataFrame:
    """Return each example's label and cue features, with a trailing 1 for the intercept."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            n_rows = len(batch)
            intercept_entries = (
                np.arange(n_rows),
                np.full(n_rows, len(cues)),
                np.ones(n_rows),
            )
            strengths = CueOccurrences(batch["text"], cues).strengths()
            features = _sum_to_sparse_vectors([strengths, intercept_entries], scale)
            yield pa.record_batch({"label": batch["label"], "features": features})

    return examples.mapInArrow(vectorise, _EXAMPLES_SCHEMA)


def _difference_vectors(
    pairs: DataFrame, cues: pa.Array, scale: np.ndarray
) -> DataFrame:
    """Return each pair's feature difference once per label, skipping pairs with no difference.

    The combined logistic loss of the two rows is ``2 log(2 cosh(d / 2))``, a smooth absolute value
    of the logit difference ``d``. This lets standard logistic regression apply the pairing penalty.
    """

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES, "sentence"):
            pair, cue, strength = CueOccurrences(batch["swapped"], cues).strengths()
            matrices = [
                CueOccurrences(batch["sentence"], cues).strengths(),
                (pair, cue, -strength),
            ]
            diffs = _sum_to_sparse_vectors(matrices, scale)
            for label in (0.0, 1.0):
                yield pa.record_batch(
                    {"label": np.full(len(diffs), label), "features": diffs}
                )

    return pairs.mapInArrow(vectorise, _EXAMPLES_SCHEMA)


def _sum_to_sparse_vectors(
    matrices: list[tuple[np.ndarray, ...]], scale: np.ndarray
) -> pa.StructArray:
    """Sum sparse COO matrices, scale the columns, and return the non-zero rows as MLlib vectors."""
    row, column, value = map(np.concatenate, zip(*matrices))
    cell_ids, first_index = factorize_keys(row * len(scale) + column)
    value = np.bincount(cell_ids, value) * scale[column[first_index]]
    first_index = first_index[value != 0]
    value = value[value != 0]
    offsets = run_offsets(row[first_index])
    fields = {
        "type": np.zeros(len(offsets) - 1, np.int8),
        "size": np.full(len(offsets) - 1, len(scale), np.int32),
        "indices": ragged_to_arrow(column[first_index].astype(np.int32), offsets),
        "values": ragged_to_arrow(value, offsets),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _fit(
    labelled: DataFrame, differences: DataFrame, size: int, pairing_weight: float
) -> np.ndarray:
    n_examples = max(labelled.count(), 1)
    n_diffs = differences.count()
    # The intercept must not apply to pairs, so it is modelled as a feature. MLlib ignores constant
    # features; these all-zero rows give it non-zero variance and only add a constant to the loss.
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), size))
    padding = labelled.sparkSession.range(2).select(F.col("id").cast("double"), zeros)
    train = (
        labelled.withColumn("weight", F.lit(1.0))
        .union(
            differences.withColumn(
                "weight", F.lit(pairing_weight * n_examples / max(n_diffs, 1))
            )
        )
        .union(padding.withColumn("weight", F.lit(n_examples / 2)))
    )
    total_weight = n_examples * (2 + (pairing_weight if n_diffs else 0))
    regression = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=_REG_PARAM / total_weight,
        elasticNetParam=_L1_RATIO,
        maxIter=_ITERATIONS,
    )
    n_partitions = (n_examples + n_diffs) // _ROWS_PER_TASK + 1
    return regression.fit(train.coalesce(n_partitions)).coefficients.toArray()
