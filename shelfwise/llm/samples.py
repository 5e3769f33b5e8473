"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_SAMPLED = 20_000


def labelled_sample(docs: DataFrame, rows: int, seed: int = 5, longest: int = LONGEST_SAMPLED,
                    stratum: str | None = None) -> pa.Table:
    """About ``rows`` documents at most, chosen by a hash of doc_id, whole texts
    of up to ``longest`` characters: the result is at most about ``rows * longest``
    characters. Rows without text are left out; the choice repeats. Values of
    ``stratum`` each get an equal part, or all their rows if they have fewer."""
    usable = docs.filter(F.length("text").between(1, longest))
    own = F.lit(0) if stratum is None else F.col(stratum)
    sizes = usable.groupBy(own.alias("name")).count().orderBy(F.desc("count"), "name").limit(rows).collect()
    rate = F.lit(0)
    for row in sizes:
        share = int(min(1.0, rows / len(sizes) / row["count"]) * 1_000_000)
        rate = F.when(own.eqNullSafe(F.lit(row.name)), max(share, 1)).otherwise(rate)
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < rate
    return usable.filter(part).orderBy("doc_id").toArrow()
