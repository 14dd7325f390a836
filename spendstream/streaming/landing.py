"""Landing topics and dimension files as append-only tables, exactly once.

Spark's file sink commits each micro-batch atomically and records it in the
query's checkpoint, and the sources record what they have read, so a stopped
and restarted landing neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendstream.schemas import ENVELOPE_COLUMNS
from spendstream.sources.dimension_files import number_lines, parse_csv_lines
from spendstream.streaming.batch_tables import BatchTables
from spendstream.streaming.live_jobs import append_rows, start


def land_topic(
    envelopes: DataFrame, table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append every message of a topic stream once to a Parquet table, however late it comes.

    The query remembers each (partition, offset) it has landed, so a copy is
    recognised at any distance; nothing is dropped for its age.
    """
    once = envelopes.dropDuplicates(["partition", "offset"]).select(*ENVELOPE_COLUMNS)
    return append_rows(once, table, checkpoint, available_now)


def land_dimension_files(
    lines: DataFrame, schema: StructType, folder: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Type and number the lines of each newly arrived CSV file and append them to a table.

    Numbering needs whole files, which a file-source micro-batch always holds,
    so it runs per batch. The rows are the table ``rows`` of :class:`BatchTables`
    in ``folder``.
    """
    tables = BatchTables(lines.sparkSession, folder)

    def per_batch(batch: DataFrame, number: int) -> None:
        tables.write("rows", number, parse_csv_lines(number_lines(batch), schema))

    return start(lines.writeStream.foreachBatch(per_batch), checkpoint, available_now)
