"""Segment accounts by posting volume and frequency, using k-means on log-scaled features.

Most accounts share their three feature values with many others, so clustering runs on the distinct points, weighted by
account count. Centroids are initialized from quantile buckets of debit count rather than at random, so segments are
deterministic, ordered roughly from least to most active, and at least as compact as those buckets.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log1p,
    struct,
)

from ledgerspark.operators.sequence import SkewAwareWindow
from ledgerspark.plans.turnover import CREDIT, DEBIT, posting_legs
from ledgerspark.scratch import ScratchDir, materialize

FEATURE_COLUMNS = ("debet_count", "credit_count", "active_days")
# Stop iterating when less than this fraction of accounts would be reassigned.
SETTLED_SHARE = 0.01
MAX_ITERATIONS = 1_000

Centroids = Sequence[Sequence[float]]


def build_account_features(postings: DataFrame) -> DataFrame:
    """Count the debits, credits and active days of each account."""
    return (
        posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            count_if(col("side") == DEBIT).alias("debet_count"),
            count_if(col("side") == CREDIT).alias("credit_count"),
            count_distinct("oper_date").alias("active_days"),
        )
    )


def segment_accounts(postings: DataFrame, num_segments: int) -> DataFrame:
    """Return each account's features and zero-based `segment`. Raises RuntimeError if k-means does not converge."""
    accounts = materialize(build_account_features(postings))
    with ScratchDir(postings.sparkSession) as scratch:
        centroids = _init_centroids(accounts, num_segments, scratch)
        if not centroids:
            return accounts.withColumn("segment", lit(0))
        points = scratch.save(
            accounts.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("weight"))
        )
        assignment = _nearest_centroid(centroids)["segment"]
        clusters = _summarize_segments(points, assignment, assignment)
        for _ in range(MAX_ITERATIONS):
            centroids = _reseed_empty_segments(
                points, [cluster.centre for cluster in clusters], num_segments
            )
            new_assignment = _nearest_centroid(centroids)["segment"]
            new_clusters = _summarize_segments(points, new_assignment, assignment)
            moved, total = sum(cluster.moved for cluster in new_clusters), sum(
                cluster.size for cluster in new_clusters
            )
            if len(centroids) == len(clusters) and moved < SETTLED_SHARE * total:
                return accounts.withColumn("segment", assignment)
            assignment, clusters = new_assignment, new_clusters
    raise RuntimeError(
        f"the segments have not settled after {MAX_ITERATIONS} iterations"
    )


def _init_centroids(
    accounts: DataFrame, num_buckets: int, scratch: ScratchDir
) -> Centroids:
    """Return the centroids of equal-sized buckets of accounts, ordered by debit count and then account key."""
    # Safe to collect: the number of distinct debit counts is bounded by about sqrt(2 * postings).
    histogram = sorted(accounts.groupBy("debet_count").count().collect())
    if not histogram:
        return []
    offsets = [0, *accumulate(size for _, size in histogram)]
    bucket_size, remainder = divmod(offsets[-1], num_buckets)
    bucket = lit(0)
    for boundary in range(1, num_buckets):
        boundary_rank = boundary * bucket_size + min(boundary, remainder)
        index = bisect_left(offsets, boundary_rank) - 1
        debit_count = histogram[index].debet_count
        local_rank = boundary_rank - offsets[index]
        bucket += expr(
            f"int(debet_count > {debit_count} or (debet_count = {debit_count} and place > {local_rank}))"
        )
    ranked = SkewAwareWindow(
        accounts, "debet_count", ["account_rk"], scratch
    ).with_running_totals({"place": lit(1)})
    return [
        cluster.centre
        for cluster in _summarize_segments(
            ranked.withColumn("weight", lit(1)), bucket, bucket
        )
    ]


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's index as `segment`."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(log1p({name}) - double('{value}'), 2)"
            for name, value in zip(FEATURE_COLUMNS, centroid)
        )
        candidates.append(f"named_struct('distance', {distance}, 'segment', {segment})")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _summarize_segments(
    points: DataFrame, assignment: Column, previous: Column
) -> list[Row]:
    """Return each non-empty segment's `size`, centroid (`centre`) and number of accounts reassigned to it (`moved`)."""
    means = ", ".join(
        f"sum(weight * log1p({name})) / sum(weight)" for name in FEATURE_COLUMNS
    )
    summaries = (
        points.withColumns({"segment": assignment, "previous": previous})
        .groupBy("segment")
        .agg(
            expr("sum(weight) as size"),
            expr("sum(if(segment = previous, 0, weight)) as moved"),
            expr(f"array({means}) as centre"),
        )
    )
    return sorted(summaries.collect())


def _reseed_empty_segments(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Reseed each empty segment with the highest-cost point, stopping if every point coincides with a centroid."""
    while len(centroids) < num_segments:
        cost = (_nearest_centroid(centroids)["distance"] * col("weight")).alias("cost")
        (candidate,) = points.select(
            F.max(struct(cost, array(*map(log1p, FEATURE_COLUMNS)).alias("point")))
        ).first()
        if candidate.cost < 1e-18:
            break
        centroids = [*centroids, candidate.point]
    return centroids
