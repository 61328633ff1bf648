"""Loading and reconciliation of the audit trail, the trigger log and the stored summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.clock import instant, utc
from payrisk.functions.numbers import holds
from payrisk.jobs.backfill import backfill_scores
from payrisk.operators import rules
from payrisk.schemas import AUDIT_SCHEMA, AUDIT_TABLE, TRIGGER_SCHEMA, TRIGGER_TABLE
from payrisk.session import work_folder
from payrisk.sources.tables import read_table, read_tables

FIRST_SUMMARY_AT = utc("2025-04-05 06:30")
TRIAL_SCORED_AT = utc("2025-04-20")
FINAL_SCORED_AT = utc("2025-04-17")
