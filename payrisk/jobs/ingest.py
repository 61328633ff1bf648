"""Move payments between topics, typed tables, the archive and record files."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from payrisk.operators.messages import (
    deduplicate_payments,
    count_messages,
    parse_payments,
    split_malformed,
    split_unusable,
    to_messages,
)
from payrisk.operators.quality import split_valid
from payrisk.schemas import PAYMENT
from payrisk.session import cached, run_concurrently
from payrisk.sources.records import FILE_FORMATS, RecordType, write_records
from payrisk.sources.stores import append_load
from payrisk.sources.topics import Topic
from payrisk.sources.unique import UniqueTable

log = logging.getLogger(__name__)


def ingest_messages(
    messages: DataFrame, output: str, quarantine_path: str, load_id: str
) -> dict[str, int]:
    """Parse messages into the typed table `output`, writing malformed ones to `quarantine_path`.

    Returns the total, accepted, rejected and incomplete counts.
    """
    with cached(parse_payments(messages)) as parsed:
        counts = count_messages(parsed).first().asDict()
        accepted, rejected = split_malformed(parsed)
        run_concurrently(
            messages.sparkSession,
            lambda: append_load(accepted, output, load_id),
            lambda: append_load(rejected, quarantine_path, load_id),
        )
    log.info("Ingested load %s: %s", load_id, counts)
    return counts


def merge_into_archive(
    messages: DataFrame, archive: UniqueTable, quarantine_path: str, load_id: str
) -> None:
    """Append payments not yet in the archive. Date partitions with no new rows are untouched."""
    with cached(parse_payments(messages)) as parsed:
        usable, unusable = split_unusable(parsed)
        append_load(unusable, quarantine_path, load_id)
        archive.append_new(
            deduplicate_payments(usable).withColumnRenamed("received_at", "sent_at")
        )


def publish_payments(payments: DataFrame, topic: Topic, load_id: str) -> None:
    """Publish each distinct payment as a JSON message keyed by `user_id`."""
    distinct_payments = payments.select(*PAYMENT.names).distinct()
    topic.publish(to_messages(distinct_payments, PAYMENT, key="user_id"), load_id)


def export_records(
    records: DataFrame,
    record_type: RecordType,
    output_dir: str,
    formats: Sequence[str] = FILE_FORMATS,
) -> None:
    """Write one new subdirectory per format. Records failing schema validation go to `invalid`."""
    with cached(
        record_type.validate(records.select(*record_type.schema.names))
    ) as validated:
        valid, invalid = split_valid(validated)
        invalid.write.parquet(f"{output_dir}/invalid")
        writes = [
            partial(write_records, valid, f"{output_dir}/{fmt}", record_type, fmt)
            for fmt in formats
        ]
        run_concurrently(records.sparkSession, *writes)
