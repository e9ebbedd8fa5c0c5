"""A small filter that tells which rows can't be in a set of ids, before a join moves them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.session import ship_python_code

BITS, PAGE_BITS = 1 << 26, 1 << 15


def possible_members(ids: DataFrame, key: str) -> Callable[[Column], Column]:
    """A condition on keys that holds for every key in ``ids`` and for few others.

    Each id sets one bit of a table of 8 MB, whatever their number; that table is all the Spark driver
    and the tasks get. With very many ids more other keys pass, so a join must still decide."""
    ship_python_code()
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS))
    pages = (ids.dropna(subset=[key]).select(place(F.col(key)).alias("bit"))
             .groupBy(F.floor(F.col("bit") / PAGE_BITS).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("bit") % PAGE_BITS).alias("bits")).collect())
    table = np.zeros((BITS // PAGE_BITS, PAGE_BITS // 8), dtype=np.uint8)
    for page in pages:
        table[page["page"]] = np.frombuffer(page["bits"], dtype=np.uint8)
    flat = table.reshape(-1)

    @F.arrow_udf("boolean")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            bit = batch.to_numpy(zero_copy_only=False)
            yield pa.array(flat[bit >> 3] >> (bit & 7) & 1 == 1)

    return lambda column: look_up(place(column))
