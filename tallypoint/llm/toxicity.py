"""A toxicity classifier: boosted trees over dense features, with calibrated probabilities.

The lexicon and the trees are learned from the same labels. To avoid target leakage, each training
text is featurized with the lexicon learned from the other folds, and the calibration is fitted on
out-of-fold margins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod, struct, xxhash64

from tallypoint.arguments import require_integer
from tallypoint.llm.boosting import BoostedTrees, BoostingConfig, IsotonicCalibration
from tallypoint.llm.frames import (
    RollingCheckpoint,
    Workspace,
    broadcast_if_small,
    is_broadcastable,
    apply_text_udf,
    to_struct_array,
    broadcast_with_code,
    unique_column_name,
    materialize,
    slice_text_batches,
    with_struct_fields,
)
from tallypoint.llm.toxic_terms import (
    FOLDS,
    collect_terms,
    extend_lexicon,
    learn_terms,
    term_broadcast_size,
    with_matched_terms,
)
from tallypoint.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    Lexicon,
    extract_toxicity_features,
)

_PREDICTION_SCHEMA = "struct<score: double, predicted: int>"


class ToxicityModel(NamedTuple):
    """A fitted model. Learned terms are in ``lexicon``, or ``stored_terms`` if too many to broadcast."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibration
    stored_terms: DataFrame | None = None

    def verdicts(
        self, texts: pa.Array, matched_terms: pa.ListArray | None = None
    ) -> pa.StructArray:
        """Return ``score`` and ``predicted`` for each text, given any matches from ``stored_terms``."""
        lexicon = (
            self.lexicon
            if matched_terms is None
            else extend_lexicon(self.lexicon, matched_terms.flatten())
        )
        features = extract_toxicity_features(texts, lexicon)
        has_words = features[:, FEATURES.index("n_words")] > 0
        scores = (
            self.calibration.probabilities(self.trees.margins(features)) * has_words
        )
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    insults: Sequence[str] = INSULTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> ToxicityModel:
    """Train on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_training_rows`` labels are sampled by id hash; only the features of their texts
    are collected to the driver. Null ids and labels are skipped, conflicting labels resolve to
    toxic, and examples are deduplicated by id and by text. With no labels, every text scores 0.

    The lexicon includes every qualifying term. If it exceeds ``limits.MAX_BROADCAST_VALUES``, it
    stays in a DataFrame and is read in pages, which produces the same scores.
    """
    require_integer("max_training_rows", max_training_rows, 1)
    with Workspace() as workspace:
        sampled_labels = workspace.store(
            labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("int")).alias("toxic"))
            .orderBy(xxhash64("doc_id"))
            .limit(max_training_rows)
        )
        examples = workspace.store(
            docs.select("doc_id", col("text").cast("string"))
            .join(broadcast_if_small(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("fold", pmod(xxhash64("text"), FOLDS))
        )
        terms = workspace.store(learn_terms(examples))
        base_lexicon = Lexicon(tuple(insults))
        if is_broadcastable(terms, term_broadcast_size()):
            collected_terms, stored_terms = collect_terms(terms), None
            *fold_lexicons, lexicon = (
                extend_lexicon(base_lexicon, collected_terms, fold)
                for fold in range(FOLDS + 1)
            )
        else:
            fold_lexicons, lexicon, stored_terms = (
                [base_lexicon] * FOLDS,
                base_lexicon,
                materialize(terms),
            )
            examples = with_matched_terms(examples, terms, "held", workspace.store)
        features, targets, folds = _collect_training_features(examples, fold_lexicons)
    margins = np.zeros(len(features))
    for fold in range(FOLDS):
        in_fold = folds == fold
        margins[in_fold] = BoostedTrees.fit(
            features[~in_fold], targets[~in_fold], boosting
        ).margins(features[in_fold])
    trees = BoostedTrees.fit(features, targets, boosting)
    return ToxicityModel(
        lexicon, trees, IsotonicCalibration.fit(margins, targets), stored_terms
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted`` (1 if score >= 0.5).

    Scores depend only on the text, and no shuffle is needed. Null or empty texts score 0, long texts
    are not truncated, and duplicate rows score the same. Columns with the same names are replaced.
    """
    broadcast_model = broadcast_with_code(
        docs.sparkSession, model._replace(stored_terms=None)
    )
    if model.stored_terms is None:
        return with_struct_fields(
            docs,
            apply_text_udf(
                lambda texts: broadcast_model.value.verdicts(texts), _PREDICTION_SCHEMA
            ),
        )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield broadcast_model.value.verdicts(batch["text"], batch["held"])

    terms_col = unique_column_name(docs, "held")
    docs_with_terms = with_matched_terms(
        docs, model.stored_terms, terms_col, RollingCheckpoint().store
    )
    inputs = struct(
        col("text").cast("string").alias("text"), col(terms_col).alias("held")
    )
    return with_struct_fields(
        docs_with_terms, arrow_udf(score_batches, _PREDICTION_SCHEMA)(inputs)
    ).drop(terms_col)


def _collect_training_features(
    examples: DataFrame, fold_lexicons: list[Lexicon]
) -> tuple[np.ndarray, ...]:
    """Collect features, labels and folds, sorted so the order is independent of partitioning."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for fold, lexicon in enumerate(fold_lexicons):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                if "held" in fold_batch.column_names:
                    lexicon = extend_lexicon(
                        lexicon, fold_batch["held"].flatten(), fold
                    )
                columns = (
                    extract_toxicity_features(fold_batch["text"], lexicon),
                    fold_batch["toxic"],
                    fold_batch["fold"],
                )
                rows = list(np.column_stack(columns))
                yield pa.record_batch({"row": pa.array(rows, pa.list_(pa.float64()))})

    feature_rows = examples.mapInArrow(
        featurize_batches, "row array<double>"
    ).toArrow()["row"]
    matrix = (
        feature_rows.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES) + 2)
    )
    matrix = matrix[np.lexsort(matrix.T)]
    return matrix[:, :-2], matrix[:, -2], matrix[:, -1]
