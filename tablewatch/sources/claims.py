"""Claims that let one run at a time add the rows of a day to a table.

Plain Parquet tables have no transactions: two runs that both find a day missing would both
append it.  A run therefore claims the day first.  A claim is a view beside the table, as a
catalog creates a name once only, whoever asks; it holds who claimed the day and when, and
no files.  A run that finds the day claimed waits, then looks at the table again.

The claim of a run that died grows stale.  The next run moves it aside under a name made
from its owner, which again can succeed once only, so two waiting runs never both take over.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablewatch.sources.catalog import quoted_table, table_scan

WAIT_SECONDS = 2 * 3600
#: Longer than any run takes: a claim of this age belongs to a run that has died.
STALE_SECONDS = 24 * 3600
POLL_SECONDS = 1.0


class ClaimError(RuntimeError):
    """Another run has held a day for longer than this one may wait."""


def _create(spark: SparkSession, claim: str, owner: str) -> bool:
    try:
        spark.sql(f"CREATE VIEW {quoted_table(claim)} AS SELECT '{owner}' AS owner, {time.time():.3f}D AS claimed_at")
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        return False
    return True


def _holder(spark: SparkSession, claim: str) -> tuple[str, float] | None:
    """Owner of a claim and its age in seconds; None if it has been released."""
    try:
        owner, claimed_at = table_scan(spark, claim).select("owner", F.col("claimed_at").cast("double")).first()
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        return None
    return owner, time.time() - claimed_at


def _move_aside(spark: SparkSession, claim: str, owner: str) -> None:
    """Retire a stale claim; whoever comes second changes nothing."""
    try:
        spark.sql(f"ALTER VIEW {quoted_table(claim)} RENAME TO {quoted_table(f'{claim}_{owner}')}")
    except AnalysisException as error:
        if error.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"):
            raise


@contextmanager
def claimed(
    spark: SparkSession, table: str, days: Iterable[dt.date], wait_seconds: float = WAIT_SECONDS, stale_seconds: float = STALE_SECONDS
) -> Iterator[None]:
    """Hold days of a table while the block runs; no other run that claims one of them runs at the same time.

    Days are claimed in order, so runs never wait for each other in a circle.  On entry the
    table is refreshed, so that the block sees what the run before has appended.
    """
    owner, held, give_up = uuid.uuid4().hex, [], time.monotonic() + wait_seconds
    try:
        for day in sorted(set(days)):
            claim = f"{table}_claim_{day:%Y%m%d}"
            while not _create(spark, claim, owner):
                holder = _holder(spark, claim)
                if holder and holder[1] > stale_seconds:
                    _move_aside(spark, claim, holder[0])
                elif holder and time.monotonic() > give_up:
                    raise ClaimError(f"run {holder[0]} has held {claim} for {holder[1]:.0f} seconds")
                elif holder:
                    time.sleep(POLL_SECONDS)
            held.append(claim)
        if spark.catalog.tableExists(quoted_table(table)):
            spark.catalog.refreshTable(quoted_table(table))
        yield
    finally:
        for claim in held:
            holder = _holder(spark, claim)
            if holder and holder[0] == owner:
                spark.sql(f"DROP VIEW {quoted_table(claim)}")
