"""Approximate distinct counts and heavy-hitter detection without shuffling every distinct position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from gammatlas.functions import clock
from gammatlas.geometry import Mesh
from gammatlas.operators.components import node_id
from gammatlas.sources.workspace import materialize_with_metrics

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15

_BUCKETS_PER_SHARE = 16


def approx_distinct_nodes(readings: DataFrame, mesh: Mesh) -> DataFrame:
    """Return the reading count and the estimated daily and cumulative distinct nodes per `utc_day`."""
    # The unpartitioned window only processes one sketch per calendar day.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("utc_day"))
    return (
        readings.withColumns(mesh.node())
        .groupBy(clock.utc_day().alias("utc_day"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg(node_id(), _REGISTER_BITS).alias("sketch"),
        )
        .select(
            "utc_day",
            "n_readings",
            hll_sketch_estimate("sketch").alias("spots_today"),
            hll_sketch_estimate(cumulative_sketch).alias("spots_to_date"),
        )
    )


def find_heavy_hitters(df: DataFrame, key: Sequence[str], one_in: int) -> DataFrame:
    """Return exactly the keys that account for at least `1 / one_in` of all rows, with their `n_rows`.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, which at most `one_in` buckets can do, so the second pass counts only the
    keys in those buckets.
    """
    bucket = pmod(xxhash64(*key), lit(_BUCKETS_PER_SHARE * one_in))
    hashed = df.select(*key, bucket.alias("bucket"))
    bucket_counts = hashed.groupBy("bucket").agg(count("*").alias("n_rows"))
    bucket_counts, total_rows = materialize_with_metrics(bucket_counts, F.sum("n_rows"))
    is_heavy = col("n_rows") * one_in >= total_rows
    return (
        hashed.join(broadcast(bucket_counts.filter(is_heavy)), "bucket", "semi")
        .groupBy(*key)
        .agg(count("*").alias("n_rows"))
        .filter(is_heavy)
    )
