"""Rescore a payment archive in batch."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from payrisk.functions.clock import utc_date
from payrisk.functions.records import payment_time
from payrisk.operators.features import ONLINE_FEATURES
from payrisk.operators.rules import Rule
from payrisk.operators.scoring import RULES_VERSION, score_archive, to_score_records
from payrisk.sources.stores import upsert_rows


def backfill_scores(
    payments: DataFrame,
    output: str,
    model_version: str = RULES_VERSION,
    scored_at: datetime | None = None,
    rules: Sequence[Rule] | None = None,
    inputs: Sequence[str] = (),
) -> None:
    """Upsert a full score record for every distinct payment into the Parquet table `output`.

    The table is partitioned by `event_date` and keeps each payment's record from the latest run
    that scored it. `inputs` lists any extra payment columns required by custom rules.
    """
    scored = score_archive(payments, rules, ONLINE_FEATURES, keep=inputs)
    records = to_score_records(scored, model_version, scored_at)
    records_with_date = records.withColumn("event_date", utc_date(payment_time()))
    upsert_rows(records_with_date, output, "transaction_id", "event_date")
