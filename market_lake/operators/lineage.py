"""Resolve which tax IDs belong to the same issuer over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    trim,
    upper,
    when,
)

from market_lake.execution import materialize
from market_lake.operators.relational import join_aggregate

# Four letters and a share-class number. Placeholders such as "NÃO HÁ" don't match, so they
# create no edges.
VALID_TICKER_PATTERN = r"^[A-Z]{4}[0-9]{1,2}\z"


def build_issuer_lineage(assets: DataFrame, securities: DataFrame) -> DataFrame:
    """Group tax IDs that are transitively connected by a shared regulator code or ticker.

    ``lineage`` is the group's smallest tax ID and ``members`` is its size. Tax IDs that share a
    code or ticker are each linked to the smallest among them, rather than pairwise.
    """
    ticker = upper(trim("codigo_negociacao"))
    codes = assets.select("cnpj_cia", col("cd_cvm").cast("string"))
    tickers = securities.select(
        "cnpj_companhia", when(ticker.rlike(VALID_TICKER_PATTERN), ticker)
    )
    identifiers = materialize(
        codes.union(tickers).toDF("cnpj", "mark").dropna(subset="cnpj").distinct()
    )

    min_cnpjs = identifiers.groupBy("mark").agg(F.min("cnpj").alias("first"))
    edges = join_aggregate(identifiers, min_cnpjs, ["mark"]).select("cnpj", "first")
    components = connected_components(edges).toDF("cnpj", "lineage")
    component_sizes = components.groupBy("lineage").agg(
        (count("*") + 1).alias("members")
    )
    companies = (
        identifiers.select("cnpj")
        .distinct()
        .join(components, "cnpj", "left")
        .withColumn("lineage", coalesce("lineage", "cnpj"))
    )
    return join_aggregate(companies, component_sizes, ["lineage"], "left").fillna(
        {"members": 1}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) to its component's smallest node (``low``), omitting self-pairs.

    Uses the large-star, small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): the number of iterations is logarithmic in the path length. Minima are
    computed by aggregation, so a high-degree node's neighbours are never collected in one task.
    """
    current_edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter(col("a") != col("b"))
    return (
        pairs.select(greatest("a", "b"), least("a", "b")).toDF("high", "low").distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    rewired = join_aggregate(edges, min_neighbours, ["low"], "left")
    return _canonicalize_edges(rewired.select("high", coalesce("smallest", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    rewired = join_aggregate(edges, min_neighbours, ["high"]).select("low", "smallest")
    return _canonicalize_edges(rewired.union(min_neighbours))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
