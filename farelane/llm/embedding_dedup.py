"""Near-duplicate detection for embeddings, using an exact range join with pivot partitioning.

For unit vectors, a cosine similarity of at least t means a distance of at most r = sqrt(2 - 2t).
Each vector is assigned to the cell of its nearest pivot and replicated to any other cell that the
triangle inequality cannot prune. Cells are then joined independently, and every matching pair is
found exactly once.

Pruning depends on the data. Clustered vectors are replicated to few cells. Vectors spread uniformly
over many dimensions are replicated to nearly all, making the cost quadratic in their number.
"""

import math

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from farelane.llm.columns import pack_rows, unpack_rows
from farelane.llm.components import connected_components
from farelane.llm.examples import sample_rows_by_hash
from farelane.llm.pivot_cells import join_tile, route, normalize_rows
from farelane.operators.joins import join_lookup
from farelane.sources.shipping import ship_library
from farelane.sources.workspace import Materializer, materialize, scratch_tables


def dedupe_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 8192,
    max_pivots: int = 4096,
) -> DataFrame:
    """Match rows whose ``embedding`` cosine similarity, in float64, is at least ``threshold``.

    Adds ``n_links``, the number of other rows matched directly; ``component_id``, the smallest
    ``vec_id`` in the connected component; and ``kept``, whether that is the row's own id. Each task
    compares two blocks of about ``block_rows`` vectors and emits counts and a spanning forest
    instead of pairs. At most ``max_pivots`` vectors are broadcast.

    A row has no matches if its id is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths never match. Duplicate rows match each other
    and get the same ``kept`` value. Ids should be unique: an id shared by several vectors may
    merge their components.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"threshold must be a cosine, got {threshold}")
    spark = vectors.sparkSession
    ship_library(spark)
    vec_id = col("vec_id").cast("long")
    vector = col("embedding")
    is_valid = vec_id.isNotNull() & _is_finite_nonzero(vector)

    by_vector = vectors.filter(is_valid).groupBy(vector.alias("vector"))
    points = by_vector.agg(F.min(vec_id).alias("id"), count("*").alias("copies"))
    with scratch_tables(spark) as materializer:
        points = materializer(points.withColumn("point", monotonically_increasing_id()))
        pivots = _sample_pivots(points, block_rows, max_pivots)
        tiles = _assign_tiles(points, pivots, threshold, block_rows, materializer)
        matches = tiles.groupBy("length", "cell", "left", "right").applyInArrow(
            lambda key, tile: join_tile(key, tile, pivots.value, threshold),
            "point long, id long, links long, connected long",
        )
        summary = materialize(
            _summarize_links(points, materializer(matches), materializer)
        )

    packed = pack_rows(
        vectors, id=vec_id, fingerprint=when(is_valid, _fingerprint(vector))
    )
    component = coalesce("component", "id")
    output_cols = {
        "n_links": coalesce("n", lit(0)),
        "component_id": component,
        "kept": component.eqNullSafe(col("id")),
    }
    packed = join_lookup(packed, summary, ["fingerprint"])
    return unpack_rows(packed.withColumns(output_cols), *output_cols)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _fingerprint(vector: Column) -> Column:
    return concat_ws(":", xxhash64(vector), xxhash64(lit(1), vector))


def _sample_pivots(points: DataFrame, block_rows: int, max_pivots: int) -> Broadcast:
    num_pivots = min(max_pivots, math.ceil(2 * points.count() / block_rows))
    sample = sample_rows_by_hash(
        points.select("vector"), "vector", num_pivots
    ).toArrow()["vector"]
    pivots = [normalize_rows(vector.values.to_numpy()[None])[0] for vector in sample]
    return points.sparkSession.sparkContext.broadcast(pivots)


def _summarize_links(
    points: DataFrame, matches: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the match count ``n`` and the ``component`` of each vector with at least one match."""
    counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("id", "connected"), materializer)
    joined = points.join(counts, "point", "left").join(
        components, expr("id = node"), "left"
    )
    summary = joined.select(
        _fingerprint(col("vector")).alias("fingerprint"),
        expr("coalesce(links, 0) + copies - 1 AS n"),
        expr("coalesce(component, id) AS component"),
    )
    return summary.filter("n > 0")


def _assign_tiles(
    points: DataFrame,
    pivots: Broadcast,
    threshold: float,
    block_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Emit each point once for every block pair (``left``, ``right``) that it belongs to.

    A cell's primary points and its replicas are split into separate blocks, primary blocks first.
    Each primary block is paired with itself and every later block, which spreads a skewed cell
    across many tasks.
    """

    @arrow_udf("array<int>")
    def route_udf(vectors: pa.Array) -> pa.Array:
        return route(vectors, pivots.value, threshold)

    routed = materializer(points.withColumn("cells", route_udf("vector")))
    assignments = routed.select(
        *points.columns, posexplode("cells").alias("stop", "cell")
    )
    is_primary = col("stop") == 0
    block_counts = assignments.groupBy("cell").agg(
        ceil(count_if(is_primary) / block_rows).alias("homes"),
        ceil(count_if(~is_primary) / block_rows).alias("guests"),
    )
    assignments = join_lookup(
        assignments, materializer(block_counts.filter("homes > 0")), ["cell"], "inner"
    )
    point_hash = xxhash64("point")
    num_primary = col("homes")
    num_replica = col("guests")
    block = when(is_primary, pmod(point_hash, num_primary)).otherwise(
        num_primary + pmod(point_hash, num_replica)
    )
    last_paired_block = (
        when(is_primary, num_primary + num_replica).otherwise(num_primary) - 1
    )
    block_pairs = assignments.select(
        *points.columns,
        "cell",
        size("vector").alias("length"),
        block.alias("block"),
        explode(sequence(lit(0), last_paired_block)).alias("partner"),
    )
    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return block_pairs.withColumns(tile_keys).drop("partner")
