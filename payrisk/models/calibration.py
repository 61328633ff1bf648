"""Calibrate stored scores against observed fraud rates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrisk.operators.evaluation import outcomes_by_score
from payrisk.schemas import DOUBLE, get_field_types, struct


def calibrate_scores(audit: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute `calibrated_probability` per model version and score using isotonic regression.

    Each version is fitted in a single task. Its input has one row per distinct score, and a
    decimal(5,4) has fewer than 200,000 values, so the input stays bounded as the audit trail grows.
    """

    def pool_adjacent_violators(scores: pa.Table) -> pa.Table:
        scores = scores.sort_by("fraud_score")
        counts = (scores[name].to_pylist() for name in ("fraud_count", "payment_count"))
        pools = []
        for n_fraud, n_payments in zip(*counts):
            n_scores = 1
            while pools and pools[-1][0] * n_payments > n_fraud * pools[-1][1]:
                n_fraud, n_payments, n_scores = (
                    a + b for a, b in zip(pools.pop(), (n_fraud, n_payments, n_scores))
                )
            pools.append((n_fraud, n_payments, n_scores))
        n_fraud, n_payments, n_scores = np.array(pools).T
        return scores.append_column(
            "calibrated_probability", [np.repeat(n_fraud / n_payments, n_scores)]
        )

    outcomes = outcomes_by_score(audit, labels, "model_version")
    schema = struct(**get_field_types(outcomes.schema), calibrated_probability=DOUBLE)
    return outcomes.groupBy("model_version").applyInArrow(
        pool_adjacent_violators, schema
    )
