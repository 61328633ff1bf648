"""Unsupervised outlier scoring for payments.

The method follows ECOD (Li et al., 2022): each feature's surprisal is derived from the empirical
tail probability of its value, and the outlier score is the sum over all features.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, greatest, least, lit, struct

from payrisk.functions.arrays import array_literal
from payrisk.models.behaviour import BEHAVIOUR_FEATURES, with_behaviour_features
from payrisk.session import cut_lineage

# Features are logarithms or small counts, so even the largest values need few bins.
_BINS_PER_UNIT = 8


def _bin_index(feature: str) -> Column:
    return expr(f"int(floor({BEHAVIOUR_FEATURES[feature]} * {_BINS_PER_UNIT}))")


@dataclass(frozen=True)
class OutlierModel:
    """Stores the surprisal per feature and bin: the negative log of the smaller tail probability."""

    surprises: dict[str, list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame) -> "OutlierModel":
        """Fit the model in a single pass that collects a small histogram per feature."""
        binned = features_df.select(
            *(_bin_index(feature).alias(feature) for feature in BEHAVIOUR_FEATURES)
        )
        bin_counts = (
            binned.unpivot([], list(BEHAVIOUR_FEATURES), "trait", "bin")
            .groupBy("trait", "bin")
            .count()
        )
        histograms = defaultdict(dict)
        for feature, bin_index, count in bin_counts.collect():
            histograms[feature][bin_index] = count
        return cls(
            {
                feature: _bin_surprisals(histograms[feature])
                for feature in BEHAVIOUR_FEATURES
            }
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `outlier_score` and `main_reason`, the feature with the largest contribution."""
        scores = {
            feature: get(
                array_literal(values, "array<double>"),
                least(_bin_index(feature), lit(len(values) - 1)),
            )
            for feature, values in self.surprises.items()
        }
        top_contributor = greatest(
            *(
                struct(score.alias("part"), lit(name).alias("trait"))
                for name, score in scores.items()
            )
        )
        return features_df.withColumns(
            {
                "outlier_score": sum(scores.values()),
                "main_reason": top_contributor["trait"],
            }
        )


def _bin_surprisals(histogram: dict[int, int]) -> list[float]:
    """Return the surprisal of each bin up to the highest observed, plus one overflow bin."""
    counts = np.zeros(max(histogram, default=0) + 2)
    counts[list(histogram)] = list(histogram.values())
    tail_counts = np.minimum(np.cumsum(counts), np.cumsum(counts[::-1])[::-1])
    # Add-one smoothing counts the payment being scored, which keeps out-of-range scores finite.
    return np.log((counts.sum() + 1) / (tail_counts + 1)).tolist()


def outlier_scores(payments: DataFrame) -> DataFrame:
    """Fit the model to an archive, and score each of its distinct payments."""
    features_df = cut_lineage(with_behaviour_features(payments))
    scored = OutlierModel.fit(features_df).score(features_df)
    return scored.select(
        "transaction_id", "user_id", "event_time", "outlier_score", "main_reason"
    )
