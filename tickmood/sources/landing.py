"""Assign sequence numbers and landing timestamps to rows ingested into a landing table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from tickmood.functions.clock import MICROSECOND, time_literal
from tickmood.schemas import LANDED, LANDING_TABLES, SEQ
from tickmood.sources.warehouse import Draft

_LAST_SEQ = "last_seq"
_LAST_LANDING = "last_landed_at"

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_ROWS_PER_TASK = 2**33


def add_landing_metadata(draft: Draft, df: DataFrame) -> DataFrame:
    """Add ``seq`` and ``landed_at`` values greater than any the warehouse has already assigned.

    Preserves row order within each partition and does not shuffle. The rows are counted first, so
    their partitioning must be deterministic, as it is for a micro-batch or a cached DataFrame.
    """
    partition_id = spark_partition_id().cast("bigint")
    row_index = monotonically_increasing_id() - partition_id * _ROWS_PER_TASK
    sizes = df.select((partition_id + 1).alias("tasks"), (row_index + 1).alias("rows"))
    num_partitions, stride = (
        size or 0 for size in sizes.agg(F.max("tasks"), F.max("rows")).first()
    )

    last_seq = (
        draft.progress[_LAST_SEQ] if _LAST_SEQ in draft.progress else _max_seq(draft)
    )
    now = datetime.now(UTC).replace(tzinfo=None)
    landed_at = max(now, draft.progress_time(_LAST_LANDING) + MICROSECOND)
    draft.progress[_LAST_SEQ] = last_seq + num_partitions * stride
    draft.advance_time(_LAST_LANDING, landed_at)
    return df.withColumns(
        {
            SEQ: partition_id * stride + row_index + (last_seq + 1),
            LANDED: time_literal(landed_at),
        }
    )


def _max_seq(draft: Draft) -> int:
    tables = [draft.read(name) for name in LANDING_TABLES.values() if draft.has(name)]
    return max((table.agg(F.max(SEQ)).first()[0] or 0 for table in tables), default=0)
