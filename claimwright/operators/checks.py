"""Data quality checks that fail a job or log a warning before bad data propagates downstream."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError, MissingInputError

log = logging.getLogger(__name__)


def require_columns(frame: DataFrame, columns: Iterable[str], table: str) -> None:
    present = set(frame.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingInputError(f"{table} lacks the columns {', '.join(missing)}")


def require_non_empty(frame: DataFrame, table: str) -> None:
    if frame.isEmpty():
        raise DataQualityError(f"{table} is empty")


def null_counts(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that maps each column name to its null count."""
    counts = (F.count_if(F.col(name).isNull()) for name in columns)
    return F.map_from_arrays(F.lit(list(columns)), F.array(*counts))


def check_null_counts(
    counts: Mapping[str, int], table: str, warn_only: bool = False
) -> None:
    """Raise or warn if any count from `null_counts` is nonzero."""
    violations = ", ".join(
        f"{name} ({count})" for name, count in sorted(counts.items()) if count
    )
    if violations and warn_only:
        log.warning("%s has nulls in %s", table, violations)
    elif violations:
        raise DataQualityError(f"{table} has nulls in {violations}")


def check_no_nulls(
    frame: DataFrame, columns: Sequence[str], table: str, warn_only: bool = False
) -> None:
    """Raise or warn if any of the columns contains nulls. A missing column always raises."""
    require_columns(frame, columns, table)
    check_null_counts(frame.agg(null_counts(columns)).first()[0], table, warn_only)


def verify_row_count(written: DataFrame | int, expected_rows: int, table: str) -> None:
    """Raise if `written`, a newly written table or its row count, differs from `expected_rows`."""
    actual_rows = written if isinstance(written, int) else written.count()
    if actual_rows != expected_rows:
        raise DataQualityError(
            f"{table}: expected {expected_rows} rows but read back {actual_rows}"
        )
    log.info("%s: %d rows written and read back", table, actual_rows)
