"""Email engagement flags kept current while feedback events stream in.

Each micro-batch of feedback events is reduced to distinct days, joined to the
static recipient master and pivoted as in a batch run. Its flags and latest
dates are upserted into the table, which keeps the largest of each. That makes
repeated events harmless, and an event of any age still updates its key. The
stream itself holds no state, however long it runs. The checkpoint makes it
resume where it stopped, and a batch that runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.engagement import STANDARD_CODES, date_column, engagement_from_events, flag_column
from tidemark.plans.workspace import cut_lineage
from tidemark.streaming.upserts import ChangeLogTable

ENGAGEMENT_KEYS = ("client_id", "tactic_id")
ENGAGEMENT_OUTPUT = (
    "client_id", "tactic_id",
    *[c for name in STANDARD_CODES.values() for c in (flag_column(name), date_column(name))],
)


def start_engagement_flags(
    events_stream: DataFrame,
    recipients: DataFrame,
    email_tactic_ids: DataFrame,
    table: ChangeLogTable,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that upserts the (client, tactic) rows of each batch into ``table``.

    The email tactic list is derived from the assignment history; it is
    written once as a table so micro-batches do not recompute it.
    """
    tactics = cut_lineage(email_tactic_ids.select("tactic_id").distinct(), "email-tactics")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(engagement_from_events(recipients, batch, tactics), batch_id)

    writer = events_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
