"""A quality classifier for partially labelled corpora, using co-training (Blum and Mitchell, 1998).

One classifier uses only a document's text, the other only its metadata. In each round, both score every unlabelled
document, and a sample of each one's confident predictions becomes pseudo-labels for the other. The final score
multiplies their calibrated odds, assuming the views are conditionally independent.

The texts are read once to build a feature table. Only bounded samples of that table are collected for fitting.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import (
    with_non_inlined_column,
    parse_expressions,
    quoted,
    require_columns,
)
from comeback.llm.quality_views import (
    ViewModel,
    content_features,
    fit_view,
    metadata_features,
)
from comeback.llm.scratch import materialize
from comeback.sources.tables import repartition_if_small

METADATA_COLUMNS = ("source", "lang", "n_chars")

# L2 penalty for each view's classifier.
L2_PENALTIES = {"content": 0.01, "metadata": 1.0}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. A fit uses at most `max_labelled` true labels and `rounds * max_exchanged` pseudo-labels.

    A view can pseudo-label a document if its predicted probability reaches `confidence`, unless the other view
    reaches that threshold for the opposite label. Pseudo-labels preserve the class proportions and have sample
    weight `pseudo_weight`.
    """

    metadata: Sequence[str] = METADATA_COLUMNS
    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 20_000
    max_exchanged: int = 2_000
    pseudo_weight: float = 0.5
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """The per-view classifiers, the prior log-odds, and the number of pseudo-labels each view received.

    If the labels do not cover both classes, there are no classifiers and every document with words has probability 1.
    """

    settings: CoTrainingConfig
    views: Mapping[str, ViewModel] = field(default_factory=dict)
    prior: float = math.inf
    n_received: Mapping[str, int] = field(default_factory=dict)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents, returning the same columns as `classify_quality`."""
        return self.score_features(_extract_features(docs, self.settings))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to documents that meet the quality threshold, preserving all columns and avoiding a shuffle."""
        features = docs.select(
            F.struct("*").alias("document"), *_view_columns(docs, self.settings)
        )
        return (
            self.score_features(features, "document")
            .filter("kept")
            .select("document.*")
        )

    def score_features(self, features: DataFrame, key: str = "doc_id") -> DataFrame:
        """Score rows that have a feature column for each view."""
        log_odds_by_view = {
            view: (
                self.views[view].log_odds(F.col(view))
                if self.views
                else F.when(F.isnotnull(view), self.prior)
            )
            for view in L2_PENALTIES
        }
        scored = features.select(
            key, *(log_odds.alias(view) for view, log_odds in log_odds_by_view.items())
        )
        # Both views' log-odds include the prior, so subtract it once to avoid double counting.
        combined = F.col("content") + (
            F.col("metadata") - self.prior if self.views else 0
        )
        return scored.select(
            key,
            *(
                _probability(F.col(view)).alias(f"{view}_probability")
                for view in L2_PENALTIES
            ),
            _probability(combined).alias("probability"),
        ).withColumn("kept", F.col("probability") >= self.settings.min_probability)


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `probability` of being high quality, per-view probabilities and `kept` flag.

    `labels` must have `doc_id` and `quality`. Conflicting labels and labels other than 0 or 1 are ignored.
    Text that is null or has no words gets probability 0. Null metadata is treated as a regular value. Duplicate rows
    are all counted and returned. Rows with a null id are scored but excluded from training. Empty input returns an
    empty result.
    """
    features = _build_labelled_features(docs, labels, config)
    return _co_train(features, config).score_features(features)


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit the model used by `classify_quality`, for filtering these documents or scoring others."""
    return _co_train(_build_labelled_features(docs, labels, config), config)


def _view_columns(docs: DataFrame, config: CoTrainingConfig) -> list[Column]:
    require_columns(
        docs, ["doc_id", "text", *config.metadata], "The table of documents"
    )
    content = content_features(F.col("text"))
    metadata = metadata_features(docs, config.metadata)
    return [content.alias("content"), metadata.alias("metadata")]


def _extract_features(docs: DataFrame, config: CoTrainingConfig) -> DataFrame:
    views = _view_columns(docs, config)
    projected = docs.select(
        *map(quoted, dict.fromkeys(["doc_id", "text", *config.metadata]))
    )
    return repartition_if_small(projected).select(
        F.col("doc_id").cast("bigint"), *views
    )


def _build_labelled_features(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    require_columns(labels, ["doc_id", "quality"], "The table of labels")
    parsed_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(quality AS double) AS label"
    )
    unanimous_label = F.expr(
        "if(min(label) = max(label), int(min(label)), NULL) AS label"
    )
    resolved_labels = (
        parsed_labels.filter("label IN (0, 1)").groupBy("doc_id").agg(unanimous_label)
    )
    return materialize(
        _extract_features(docs, config).join(resolved_labels, "doc_id", "left"),
        "quality-features",
    )


def _co_train(features: DataFrame, config: CoTrainingConfig) -> QualityModel:
    valid_features = features.filter("doc_id IS NOT NULL AND content IS NOT NULL")
    labelled = valid_features.filter("label IS NOT NULL").withColumn(
        "stratum", F.lit("labelled")
    )
    labelled_sample = _stratified_sample(
        labelled, {"labelled": config.max_labelled}, seed=0
    )
    positive_rate = (
        labelled_sample["label"].to_numpy().mean() if len(labelled_sample) else 0
    )
    if not 0 < positive_rate < 1:
        return QualityModel(config)

    def fit(view: str) -> ViewModel:
        rows = pa.concat_tables([labelled_sample, pseudo_labels[view]])
        weights = np.where(
            np.arange(len(rows)) < len(labelled_sample), 1.0, config.pseudo_weight
        )
        return fit_view(
            rows[view].combine_chunks(),
            rows["label"].to_numpy(),
            weights,
            len(labelled_sample),
            L2_PENALTIES[view],
        )

    pseudo_labels = dict.fromkeys(L2_PENALTIES, labelled_sample[:0])
    models = {view: fit(view) for view in L2_PENALTIES}
    n_positive = round(positive_rate * config.max_exchanged)
    label_quotas = {1: n_positive, 0: config.max_exchanged - n_positive}
    quotas = {
        f"{view} {label}": quota
        for view in L2_PENALTIES
        for label, quota in label_quotas.items()
    }
    for round_number in range(1, config.rounds + 1):
        seen_ids = {
            view: rows["doc_id"].to_pylist() for view, rows in pseudo_labels.items()
        }
        new_labels = _stratified_sample(
            _select_pseudo_labels(
                valid_features.filter("label IS NULL"),
                models,
                seen_ids,
                config.confidence,
            ),
            quotas,
            round_number,
        )
        if not len(new_labels):
            break
        for view in L2_PENALTIES:
            if len(
                view_labels := new_labels.filter(
                    pc.starts_with(new_labels["stratum"], view)
                )
            ):
                pseudo_labels[view] = pa.concat_tables(
                    [
                        pseudo_labels[view],
                        view_labels.select(labelled_sample.column_names).cast(
                            labelled_sample.schema
                        ),
                    ]
                )
                models[view] = fit(view)
    n_received = {view: len(rows) for view, rows in pseudo_labels.items()}
    return QualityModel(
        config, models, math.log(positive_rate / (1 - positive_rate)), n_received
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, ViewModel],
    seen_ids: Mapping[str, Sequence[int]],
    confidence: float,
) -> DataFrame:
    """Select new, confident pseudo-labels from each view for the other, with a `stratum` per learner view and label."""
    threshold = math.log(confidence / (1 - confidence))
    log_odds = F.struct(
        *(model.log_odds(F.col(view)).alias(view) for view, model in models.items())
    )
    label_exprs = (
        f"""named_struct('learner', '{learner}', 'label', if(
            abs(opinion.{teacher}) >= {threshold} AND opinion.{learner} * sign(opinion.{teacher}) > -{threshold}
            {f"AND doc_id NOT IN ({', '.join(f'{doc_id}L' for doc_id in seen_ids[learner])})" if seen_ids[learner] else ""},
            int(opinion.{teacher} > 0), NULL))"""
        for learner, teacher in zip(models, reversed(list(models)))
    )
    scored = with_non_inlined_column(unlabelled.drop("label"), "opinion", log_odds)
    candidates = scored.select(
        "doc_id", *models, F.inline(F.array(*parse_expressions(*label_exprs)))
    ).filter("label IS NOT NULL")
    return candidates.withColumn("stratum", F.concat_ws(" ", "learner", "label"))


def _stratified_sample(df: DataFrame, quotas: Mapping[str, int], seed: int) -> pa.Table:
    """Sample the rows with the lowest id hashes in each `stratum`, up to its quota. Few extra rows are collected."""
    counts = dict(df.groupBy("stratum").count().collect())
    # Oversample by four standard deviations so that enough rows remain to fill the quota.
    fractions = {
        name: (quota + 4 * quota**0.5) / counts.get(name, 1)
        for name, quota in quotas.items()
    }
    fraction = F.create_map(
        *(F.lit(part) for entry in fractions.items() for part in entry)
    )[F.col("stratum")]
    hashed = df.withColumn(
        "draw", F.expr(f"shiftrightunsigned(xxhash64(doc_id, {seed}), 11) / pow(2, 53)")
    )
    table = (
        hashed.filter(F.col("draw") < fraction)
        .limit(5 * sum(quotas.values()) + 100)
        .toArrow()
        .sort_by("draw")
    )
    return pa.concat_tables(
        table.filter(pc.field("stratum") == name)[:quota]
        for name, quota in quotas.items()
    )


def _probability(log_odds: Column) -> Column:
    return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
