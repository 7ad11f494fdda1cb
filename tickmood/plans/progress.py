"""Track which landing table rows a batch job has not yet processed."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tickmood.functions.clock import to_utc_date
from tickmood.schemas import LANDED, SEQ
from tickmood.sources.warehouse import Draft, Release, Write


@dataclass(frozen=True)
class Backlog:
    """The pending ``rows`` of one feed, not yet recorded in a job's ledger.

    The ledger is a table of every processed ``seq``, with a checksum per landing date. Only dates
    whose checksum has changed are compared against it. Rows may therefore arrive out of order. The
    ledger is published with the job's tables, so reruns and restarts never apply a row twice.
    """

    ledger: str
    rows: DataFrame
    checksums: dict[str, int]

    @classmethod
    def of(cls, release: Release, ledger: str, df: DataFrame) -> Self:
        """Build the backlog by comparing a feed's rows against the named ledger.

        Spark can prune Parquet row groups on a number, but not on a timestamp without a time zone.
        So two columns are scanned once, and later scans filter on the minimum pending ``seq``.
        """
        landing_date = to_utc_date(LANDED)
        summary = (
            df.groupBy(landing_date).agg(bit_xor(xxhash64(SEQ)), F.min(SEQ)).collect()
        )
        if any(date is None for date, *_ in summary):
            raise ValueError(f"rows without {LANDED} cannot be applied in order")
        stored_checksums = release.progress.get(ledger, {})
        changed = [
            row for row in summary if stored_checksums.get(str(row[0])) != row[1]
        ]
        if not changed:
            return cls(ledger, df.where(lit(False)), {})
        dates, checksums, min_seqs = zip(*changed)
        pending = df.where(landing_date.isin(*dates) & (col(SEQ) >= min(min_seqs)))
        if seen_dates := [date for date in dates if str(date) in stored_checksums]:
            pending = pending.join(release.read(ledger, seen_dates), SEQ, "left_anti")
        return cls(ledger, pending, dict(zip(map(str, dates), checksums)))

    @property
    def dates(self) -> list[str]:
        """The sorted landing dates that may have pending rows."""
        return sorted(self.checksums)

    def of_date(self, date: str, df: DataFrame) -> Self:
        """Return the backlog for a single landing date, given that date's rows."""
        return replace(self, rows=df, checksums={date: self.checksums[date]})

    def settle(self, draft: Draft) -> dict[str, Write]:
        """Mark the rows as processed. The caller must apply the returned write to the same draft."""
        draft.progress.setdefault(self.ledger, {}).update(self.checksums)
        return {
            self.ledger: Write(
                self.rows.select(SEQ, LANDED), "append", to_utc_date(LANDED)
            )
        }
