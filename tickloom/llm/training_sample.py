"""Bounded, repeatable samples for the models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(id_col: Column | str) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def sample_by_label(rows: DataFrame, label: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at the most, picked by the hash of the
    id: the same rows each time, without a sort or a shuffle of the rows."""
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    luck = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, most / n))])
    return rows.where(luck < share[F.col(label)])
