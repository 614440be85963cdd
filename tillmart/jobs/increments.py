"""Incrementally update a stored table with the sales that arrived since its last batch."""

import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions import dates

log = logging.getLogger(__name__)

WriteFn = Callable[[DataFrame, str], None]

# A batch name encodes its sequence number, exclusive arrival watermark and cumulative sales count.
_INCREMENT_NAME_PATTERN = r"(\d+)-before-(\d{8}T\d{6}\.\d{6})-sales-(\d+)"


def catch_up(
    sales: DataFrame,
    cutoff: datetime,
    batch_names: Sequence[str],
    *,
    rebuild: WriteFn,
    add: WriteFn,
) -> None:
    """Update a table to cover all of ``sales``, given the ``batch_names`` already applied.

    A new table is built from the sales that arrived before ``cutoff``. After that, only sales past
    the last watermark are read and added, in one batch up to the cutoff and one beyond it. If the
    sales count for the range already processed has changed, the table is fully rebuilt.
    """
    checkpoints = sorted(
        match.groups()
        for name in batch_names
        if (match := re.fullmatch(_INCREMENT_NAME_PATTERN, name))
    )
    batch_number, watermark, processed_count = (
        checkpoints[-1] if checkpoints else (0, None, 0)
    )
    batch_number = int(batch_number)
    watermark = watermark and datetime.fromisoformat(watermark)
    processed_count = int(processed_count)

    def landed_since(timestamp: datetime) -> Column:
        return F.col("landed_at") >= dates.timestamp(timestamp)

    cutoff = dates.as_utc(cutoff)
    total_count = sales.count()
    count_since_cutoff, count_since_watermark, max_landed_at = (
        sales.filter(landed_since(min(cutoff, watermark or cutoff)))
        .agg(
            F.count_if(landed_since(cutoff)),
            F.count_if(landed_since(watermark or cutoff)),
            F.max("landed_at"),
        )
        .first()
    )
    if watermark and total_count - count_since_watermark != processed_count:
        log.warning(
            "the sales that landed before %s have changed; building the table anew",
            watermark,
        )
        watermark = None

    boundaries = [(cutoff, total_count - count_since_cutoff)]
    if max_landed_at:
        boundaries.append((max_landed_at + datetime.resolution, total_count))
    for batch_end, cumulative_count in boundaries:
        name = f"{batch_number + 1:08d}-before-{_format_compact_timestamp(batch_end)}-sales-{cumulative_count}"
        landed_sales = sales.filter(dates.landed_before(dates.timestamp(batch_end)))
        if watermark is None:
            rebuild(landed_sales, name)
        elif cumulative_count > processed_count:
            add(landed_sales.filter(landed_since(watermark)), name)
        else:
            continue
        batch_number = batch_number + 1
        watermark = batch_end
        processed_count = cumulative_count


def ends_after(batch: str, cutoff: datetime) -> Column:
    """Return whether the batch named in column ``batch`` covers arrivals at or after ``cutoff``."""
    return F.regexp_extract(
        batch, _INCREMENT_NAME_PATTERN, 2
    ) > _format_compact_timestamp(dates.as_utc(cutoff))


def _format_compact_timestamp(timestamp: datetime) -> str:
    return re.sub("[-:]", "", timestamp.isoformat(timespec="microseconds"))
