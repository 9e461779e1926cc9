"""Cluster companies into peer groups by financial profile, since filings have no industry code."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    lit,
    max_by,
    median,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from market_lake.execution import materialize, run_concurrently
from market_lake.functions.numbers import clip

# Maps each profile feature to its (numerator, denominator) columns.
FEATURES = {
    "margin": ("lucro", "receita"),
    "turnover": ("receita", "ativo_total"),
    "current_share": ("ativo_circulante", "ativo_total"),
    "equity_share": ("patrimonio_liquido", "ativo_total"),
}

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)

Centroid = Sequence[float]


def company_profiles(indicators: DataFrame) -> DataFrame:
    """Compute each company's median feature values across filing dates, clipped to [-1, 1]."""
    complete_rows = indicators.dropna(
        subset=[numerator for numerator, _ in FEATURES.values()]
    )
    valid_rows = complete_rows.filter((col("receita") > 0) & (col("ativo_total") > 0))
    medians = [
        clip(median(col(numerator) / col(denominator)), -1.0, 1.0).alias(name)
        for name, (numerator, denominator) in FEATURES.items()
    ]
    return valid_rows.dropna(subset="cnpj").groupBy("cnpj").agg(*medians)


def peer_groups(profiles: DataFrame, num_groups: int = 6) -> DataFrame:
    """Add ``peer_group`` using k-means on standardised features, numbered by smallest tax id.

    No group is empty and identical profiles share a group. There are fewer than ``num_groups``
    groups only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    stddevs = profiles.agg(
        *[when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = [
        col(n) / stddev if stddev else lit(0.0) for n, stddev in zip(FEATURES, stddevs)
    ]
    points = profiles.withColumn("features", array(*scaled))

    centroids = [
        point for (point,) in points.select("features").distinct().take(num_groups + 1)
    ]
    if not centroids:
        return profiles.withColumn("peer_group", lit(1))
    target_groups = min(num_groups, len(centroids))
    if len(centroids) > num_groups:
        centroids = _k_means(points, num_groups)
    # K-means can leave a cluster empty. Seed a new one with the point farthest from its centroid.
    while (
        len(min_tax_ids := _min_tax_id_per_cluster(points, centroids)) < target_groups
    ):
        centroids += points.agg(
            max_by("features", _nearest(centroids)["distance"])
        ).first()
    cluster_order = sorted(min_tax_ids, key=min_tax_ids.get)
    group_id = array_position(lit(cluster_order), _nearest(centroids)["centre"]).cast(
        "int"
    )
    return points.select(*profiles.columns, group_id.alias("peer_group"))


def _k_means(points: DataFrame, num_groups: int) -> list[Centroid]:
    vectors = points.select(array_to_vector(col("features")).alias("features"))
    fit_tasks = [
        partial(KMeans(k=num_groups, seed=seed, tol=0.02).fit, vectors)
        for seed in _SEEDS
    ]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("features", centroid, lambda x, y: (x - y) ** 2)
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return array_min(
        transform(
            lit(list(centroids)),
            lambda centroid, index: struct(
                squared_distance(centroid).alias("distance"), index.alias("centre")
            ),
        )
    )


def _min_tax_id_per_cluster(
    points: DataFrame, centroids: Sequence[Centroid]
) -> dict[int, str]:
    """Return the smallest tax id in each non-empty cluster."""
    return dict(
        points.groupBy(_nearest(centroids)["centre"]).agg(F.min("cnpj")).collect()
    )
