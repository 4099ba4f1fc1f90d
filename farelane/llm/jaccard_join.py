"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Convert each document to a set of shingles, ordered rarest first. Similar sets must share a prefix
   shingle, so documents whose prefix overlaps no other document are pruned.
2. Deduplicate identical sets and partition the rest into blocks of bounded size, such that similar
   sets tend to share a block.
3. Join the blocks' prefixes on their shingles to determine which lower-numbered blocks each set must
   probe, without enumerating document pairs. Each (set, target block) assignment is a "visit".
4. Each task indexes one block and probes it with a bounded number of sets. It applies the length,
   positional and suffix filters and verifies the remaining candidates. A pair is assigned to only
   one task, so it is verified once.

Words are runs of characters other than ASCII whitespace, with A-Z lowercased. A text with fewer
words than the shingle width has its whole word sequence as its only shingle. A null or blank text
has an empty set and matches nothing. Rows that share a ``doc_id`` are treated as one document, with
the union of their shingles. Rows with a null id are excluded from the join.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from farelane.llm.arrays import from_binary_array
from farelane.llm.columns import pack_rows, unpack_rows
from farelane.llm.components import connected_components
from farelane.llm.prefix_index import PrefixIndex
from farelane.llm.shingles import build_ordered_shingle_sets
from farelane.llm.skew import split_groups, with_group_min
from farelane.sources.workspace import Materializer, materialize, scratch_tables

# Fixed cost per set on top of its token count, which bounds the number of sets in a block.
_SET_OVERHEAD_TOKENS = 256


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity parameters and per-task size limits. The size limits never affect the result."""

    width: int = 5
    threshold: float = 0.8
    batch_bytes: int = 2**23
    block_tokens: int = 2**19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so comparisons use integer arithmetic and exact ties match."""
        return Fraction(self.threshold).limit_denominator(10**6)


class SimilarPairs(NamedTuple):
    """``members`` maps each duplicate ``doc_id`` to its ``representative``, the smallest id with the
    same set. ``pairs`` holds every similar pair of representatives, with ``doc_id`` > ``other_id``.
    """

    members: DataFrame
    pairs: DataFrame


def group_near_duplicates(
    docs: DataFrame, settings: JaccardSettings | None = None
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Both are null for rows with a null id. Pairs that are already connected are skipped: sets first
    probe only the lowest block of each prefix shingle, which connects a large cluster of near
    duplicates in linear time, and then every block that still contains another component.
    """
    with scratch_tables(docs.sparkSession) as materialize_temp:
        join = _JaccardJoin(docs, settings or JaccardSettings(), materialize_temp)
        singletons = join.sets.withColumn("component", col("doc_id"))
        initial_visits = materialize_temp(join.visits_to_lowest_blocks(singletons))
        edges = join.compare(
            singletons, initial_visits, within_blocks=True, every_link=False
        )
        components = connected_components(edges, materialize_temp)

        labeled_sets = _with_component(join.sets, components)
        remaining_visits = materialize_temp(
            join.visits_to_other_components(labeled_sets).subtract(initial_visits)
        )
        if not remaining_visits.isEmpty():
            edges = join.compare(
                labeled_sets, remaining_visits, within_blocks=False, every_link=False
            )
            components = connected_components(edges.union(components), materialize_temp)
        doc_components = materialize(
            _with_component(join.sizes, join.extend_to_members(components))
        )

    rows = pack_rows(docs, doc_id=col("doc_id")).join(doc_components, "doc_id", "left")
    return unpack_rows(
        rows.withColumnRenamed("component", "component_id"),
        "n_shingles",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings | None = None
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each component, plus rows with a null id."""
    rows = pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    return unpack_rows(
        group_near_duplicates(rows, settings).filter("doc_id <=> component_id")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings | None = None
) -> SimilarPairs:
    """Return all similar pairs of distinct sets. The pair count is quadratic in cluster size."""
    with scratch_tables(docs.sparkSession) as materialize_temp:
        join = _JaccardJoin(docs, settings or JaccardSettings(), materialize_temp)
        singletons = join.sets.withColumn("component", col("doc_id"))
        visits = materialize_temp(join.visits_to_other_components(singletons))
        pairs = join.compare(singletons, visits, within_blocks=True, every_link=True)
        members = join.members.filter("doc_id != representative").select(
            "doc_id", "representative"
        )
        return SimilarPairs(materialize(members), materialize(pairs))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _estimate_set_cost() -> Column:
    return col("shared") + _SET_OVERHEAD_TOKENS


class _JaccardJoin:
    """The materialized tables of one join. ``sets`` has one row per distinct candidate set."""

    def __init__(self, docs: DataFrame, settings: JaccardSettings, keep: Materializer):
        self._settings, self._keep = settings, keep
        all_sets = keep(
            build_ordered_shingle_sets(
                docs, settings.width, settings.ratio, settings.batch_bytes
            )
        )
        self.sizes = all_sets.select("doc_id", col("size").alias("n_shingles"))
        self._open = all_sets.filter("shared IS NOT NULL")
        members = self._open.select("doc_id", "fingerprint", "anchor", "shared")
        self.members = keep(
            with_group_min(members, "fingerprint", "doc_id", "representative")
        )
        blocks = self._deal_into_blocks(self.members.filter("doc_id = representative"))
        prefixes = self._open.select("doc_id", "size", "shared", "prefix")
        self.sets = keep(prefixes.join(blocks, "doc_id"))

    def _deal_into_blocks(self, sets: DataFrame) -> DataFrame:
        max_tokens = self._settings.block_tokens
        num_buckets = math.ceil(
            2 * (sets.agg(F.sum(_estimate_set_cost())).first()[0] or 1) / max_tokens
        )
        sets = sets.withColumn("bucket", col("anchor") % num_buckets)
        # Overflow parts of a skewed bucket get the lowest block ids, so they are probed in place.
        block_id = col("bucket") - col("part") * num_buckets
        parts = split_groups(
            sets, "bucket", "doc_id", _estimate_set_cost(), max_tokens, self._keep
        )
        return parts.select("doc_id", block_id.alias("block"))

    def extend_to_members(self, components: DataFrame) -> DataFrame:
        """Propagate each representative's component to all documents with the same set."""
        labeled_members = _with_component(
            self.members.select("doc_id", "representative"), components
        )
        propagated = with_group_min(
            labeled_members, "representative", "component", "smallest"
        )
        return propagated.selectExpr("doc_id AS node", "smallest AS component")

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return one row per prefix token of each set.

        ``longest`` is the maximum size of a similar set whose first common token is this one.
        Comparing each side's size with the other's ``longest`` is the length and positional filter.
        """
        numerator, denominator = self._settings.ratio.as_integer_ratio()
        postings = sets.select("*", posexplode("prefix").alias("position", "token"))
        max_match_size = expr(
            f"(shared - position) * {numerator + denominator} div {numerator} - size"
        )
        return postings.drop("prefix").withColumn("longest", max_match_size)

    def _offers(self, sets: DataFrame) -> DataFrame:
        """Aggregate postings by token and block. The component is null if there are several."""
        return (
            self._postings(sets)
            .groupBy("token", "block")
            .agg(
                count("*").alias("sets"),
                F.min("size").alias("size"),
                F.max("longest").alias("longest"),
                expr(
                    "if(min(component) = max(component), min(component), NULL) AS component"
                ),
            )
            .selectExpr(
                "token", "struct(block, sets, size, longest, component) AS offer"
            )
        )

    def visits_to_lowest_blocks(self, sets: DataFrame) -> DataFrame:
        """Route each set to at most one block per prefix token: the lowest with that token."""
        lowest_block = F.min("offer").over(Window.partitionBy("token"))
        routes = self._offers(sets).select(
            "token", "offer.block", lowest_block.alias("host")
        )
        return self._visits(sets, routes.filter("block != host.block"))

    def visits_to_other_components(self, sets: DataFrame) -> DataFrame:
        """Return all visits that could connect two different components.

        In any such pair of blocks, at least one contains a component other than the token's most
        common one, so blocks containing only that component need not be paired with each other.
        """
        uniform_set_count = when(col("offer.component").isNotNull(), col("offer.sets"))
        largest_uniform_block = F.max(struct(uniform_set_count, "offer.component"))
        dominant_component = largest_uniform_block.over(Window.partitionBy("token"))[
            "component"
        ]
        block_stats = self._offers(sets).withColumn("commonest", dominant_component)
        non_dominant = block_stats.filter("(offer.component = commonest) IS NOT TRUE")
        block_pairs = (
            non_dominant.selectExpr("token", "offer AS stray")
            .join(block_stats, "token")
            .filter(
                """stray.block != offer.block AND (stray.component = offer.component) IS NOT TRUE
            AND stray.size <= offer.longest AND offer.size <= stray.longest"""
            )
        )
        routes = block_pairs.selectExpr(
            "token",
            "greatest(stray.block, offer.block) AS block",
            "least(stray, offer) AS host",
        )
        return self._visits(sets, routes.distinct())

    def _visits(self, sets: DataFrame, routes: DataFrame) -> DataFrame:
        """Return ``doc_id`` and target ``block`` for each set that may have a match on a route."""
        routed = self._postings(sets).join(routes, ["token", "block"])
        candidates = routed.filter("""size <= host.longest AND host.size <= longest
            AND (component = host.component) IS NOT TRUE""")
        return candidates.select("doc_id", "host.block").distinct()

    def compare(
        self, sets: DataFrame, visits: DataFrame, within_blocks: bool, every_link: bool
    ) -> DataFrame:
        """Find matches between probe sets and their target blocks, and optionally within blocks.

        A block's probe sets are split into parts, and its own sets are replicated to each part.
        """
        sets = sets.select("doc_id", "block", "component", "shared")
        probe_sets = visits.join(sets.drop("block"), "doc_id")
        max_tokens = self._settings.block_tokens
        threshold = self._settings.ratio
        probe_sets = self._keep(
            split_groups(
                probe_sets,
                "block",
                "doc_id",
                _estimate_set_cost(),
                max_tokens,
                self._keep,
            )
        )
        max_parts = probe_sets.groupBy("block").agg(F.max("part").alias("part"))
        indexed_sets = sets.join(
            max_parts, "block", "left" if within_blocks else "inner"
        ).fillna(0, "part")
        assignments = indexed_sets.selectExpr(
            "*", "false AS guest", "0L AS first_part"
        ).unionByName(probe_sets.selectExpr("*", "true AS guest", "part AS first_part"))
        tasks = (
            assignments.join(self._open.select("doc_id", "size", "tokens"), "doc_id")
            .withColumn("part", explode(sequence("first_part", "part")))
            .withColumn(
                "probes", col("guest") | (lit(within_blocks) & (col("part") == 0))
            )
        )
        return tasks.groupBy("block", "part").applyInArrow(
            lambda table: _find_links(table, threshold, every_link),
            "doc_id long, other_id long",
        )


def _find_links(table: pa.Table, threshold: Fraction, every_link: bool) -> pa.Table:
    """Index a block's own sets and probe them for matches. Indexed sets probe only earlier ones."""
    table = table.sort_by([("guest", "ascending"), ("doc_id", "ascending")])
    doc_ids = table["doc_id"].to_numpy()
    sizes = table["size"].to_numpy()
    labels = table["component"].to_numpy().copy()
    tokens, offsets = from_binary_array(table["tokens"], np.int64)
    num_indexed = np.count_nonzero(~table["guest"].to_numpy())
    index = PrefixIndex(
        tokens[: offsets[num_indexed]],
        offsets[: num_indexed + 1],
        sizes[:num_indexed],
        threshold,
    )

    edges = [np.empty((2, 0), np.int64)]
    for probe in np.flatnonzero(table["probes"].to_numpy()):
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        eligible = labels[:num_indexed] != labels[probe]
        eligible[probe:] = False
        candidates = index.candidates(probe_tokens, sizes[probe], eligible)
        batch_size = 2
        # Verify in growing batches, since the first match in a component makes the rest redundant.
        while len(candidates):
            matches = index.verify(probe_tokens, sizes[probe], candidates[:batch_size])
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            if len(matches) and not every_link:
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[probe]
                matches = matches[first_indices]
                candidates = candidates[labels[candidates] != labels[probe]]
            edges.append(
                np.stack([np.full(len(matches), doc_ids[probe]), doc_ids[matches]])
            )
    endpoints = np.concatenate(edges, axis=1)
    return pa.table(
        {"doc_id": endpoints.max(axis=0), "other_id": endpoints.min(axis=0)}
    )
