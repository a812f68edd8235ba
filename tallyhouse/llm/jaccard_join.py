"""An exact, size-aware Jaccard self-join on word shingles (Deng, Tao and Li, "Overlap set similarity joins", 2018).

Similar sets share two of their rarest shingles. Small sets find candidates by enumerating and matching the
two-element subsets of these shingles. Large sets would produce too many subsets, so they use the posting
list of each individual shingle instead. A cost model chooses the size boundary between small and large.

Posting lists are never expanded into pairs. A list's members are assigned to the neighbourhood of its most
representative member (the hub), so the many lists of a near-duplicate cluster collapse into one neighbourhood.
Each task scans one block of a neighbourhood for connected components. Identical sets are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_doc_id,
)
from tallyhouse.llm.overlap_scan import find_components, iter_similar_texts
from tallyhouse.llm.prefixes import PrefixFilter
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize, materialize_with_metric

# Shuffling a row takes about as long as scanning this many posting list entries.
_ROW_COST = 500
_SIZE_STEP = 1.05
# Per-row overhead added to the text size, so blocks of tiny texts also have a bounded row count.
_ROW_BYTES = 1_000
_SMALL_BLOCK_FRACTION = 1 / 32
_TILE_KEYS = ("hub", "block", "outer_block")
_LINKS_SCHEMA = pa.schema(
    dict.fromkeys(("class_id", "other_id", "n_shared", "n_union"), pa.int64())
)


class JaccardJoin:
    """Self-join of a document table on the Jaccard similarity of its texts.

    Each document is represented by its set of `width`-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Two documents are linked if their intersection is at least `percent` percent
    of their union (inclusive). A text that is null or has no words has an empty set and no links. Rows with
    a null id are dropped, the rest are deduplicated by id, and other columns are ignored. Empty input
    produces empty output. `boundary` and `block_bytes` affect performance only.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        boundary: int | None = None,
        block_bytes: int = 4 << 20,
    ):
        if width < 1 or not 50 < percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the similarity must be above 50 percent"
            )
        self._width = width
        self._percent = percent
        self._block_bytes = block_bytes
        self.docs = deduplicate_by_doc_id(docs)
        self._texts = select_id_and_text(self.docs)
        prefix_filter = PrefixFilter(self._texts, width, percent)
        self._profiles = prefix_filter.profiles
        by_fingerprint = prefix_filter.profiles.where("n_shingles > 0").groupBy(
            "fingerprint"
        )
        self._classes = materialize(
            by_fingerprint.agg(
                F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
            )
        )

        prefixes = materialize(
            prefix_filter.prefixes(
                self._classes.select(F.col("class_id").alias("doc_id"))
            )
        )
        boundary = (
            choose_size_boundary(prefixes, percent) if boundary is None else boundary
        )
        self._members = _build_neighbourhoods(
            _build_postings(prefixes, percent, boundary), percent
        )

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (the lowest id in its connected component).

        Not every link has to be computed, so the cost of a near-duplicate cluster is linear in its size.
        """
        labels = connected_components(self._spanning_links())
        min_ids = labels.groupBy("component").agg(F.min("vertex").alias("lowest"))
        labelled = self._per_document(
            lookup_join(labels, min_ids, "component").withColumnRenamed(
                "vertex", "class_id"
            )
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("lowest", "class_id").alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return all links between distinct sets as `class_id`, a higher `other_id`, `n_shared` and `n_union`.

        Documents with identical sets form an equivalence class, represented by its lowest id. If only clusters
        are needed, `components` is much cheaper, because near duplicates can have quadratically many links.
        """
        width, percent = self._width, self._percent

        def find_tile_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches).sort_by("doc_id")
            ids, source_blocks, target_blocks = (
                tile[name].to_numpy() for name in ("doc_id", "home", "block")
            )
            for text_idx, (matches, *sizes) in enumerate(
                iter_similar_texts(tile["text"].combine_chunks(), width, percent)
            ):
                pairs = pa.record_batch(
                    [np.full(len(matches), ids[text_idx]), ids[matches], *sizes],
                    schema=_LINKS_SCHEMA,
                )
                yield pairs.filter(
                    (matches > text_idx)
                    & (source_blocks[matches] == target_blocks[text_idx])
                )

        hubs = (
            self._members.groupBy("hub")
            .agg(F.max("n_bytes").alias("n_bytes"))
            .withColumn("doc_id", F.col("hub"))
        )
        _, block_members = _assign_blocks(
            self._members.unionByName(hubs), "block", self._block_bytes
        )
        block_pair = F.sort_array(F.array("home", "block"))
        tile_members = _replicate_across_blocks(
            block_members.withColumn("home", F.col("block")), "block"
        ).withColumn("meeting", block_pair)
        tiles = self._with_texts(tile_members).groupBy("hub", "meeting")
        return tiles.applyInArrow(
            find_tile_links, from_arrow_schema(_LINKS_SCHEMA)
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return each document's `doc_id`, `class_id` and `n_links` (the number of other documents linked to it)."""
        directed_links = self.links().selectExpr(
            "stack(2, class_id, other_id, other_id, class_id) AS (class_id, other_id)"
        )
        neighbours = lookup_join(
            directed_links,
            self._classes.selectExpr("class_id AS other_id", "copies"),
            "other_id",
        )
        doc_counts = self._per_document(
            neighbours.groupBy("class_id").agg(F.sum("copies").alias("different"))
        )
        return doc_counts.selectExpr(
            "doc_id",
            "class_id",
            "zeroifnull(copies - 1) + zeroifnull(different) AS n_links",
        )

    def _per_document(self, class_df: DataFrame) -> DataFrame:
        documents = lookup_join(
            self._profiles,
            self._classes.join(class_df, "class_id", "left"),
            "fingerprint",
        )
        return documents.withColumn("class_id", F.coalesce("class_id", "doc_id"))

    def _spanning_links(self) -> DataFrame:
        """Return edges with the same connected components as the links within the neighbourhoods.

        The first pass scans each block with its hub. Members connected to the hub need no pairwise comparison,
        so these blocks can be small. In multi-block neighbourhoods, a second pass compares only the remaining
        members with all members, using equally sized blocks on both sides to balance replication.
        """
        small_block_bytes = F.lit(self._block_bytes * _SMALL_BLOCK_FRACTION)
        block_stats, block_members = _assign_blocks(
            self._members, "block", small_block_bytes
        )
        hubs = _replicate_across_blocks(
            block_stats.withColumn("doc_id", F.col("hub")), "block"
        )
        tile_members = union_all([block_members, hubs]).withColumn(
            "outer_block", F.lit(0)
        )
        is_unresolved = F.expr("blocks > 1 AND NOT with_hub")
        labelled, n_unresolved = materialize_with_metric(
            self._group_tiles(tile_members), F.count_if(is_unresolved)
        )
        if n_unresolved:
            outer_stats, outer_members = _assign_blocks(
                labelled.where(is_unresolved).drop("blocks"),
                "outer_block",
                self._block_bytes,
            )
            candidates = lookup_join(self._members, outer_stats, "hub", "inner")
            block_stats, inner_members = _assign_blocks(
                candidates,
                "block",
                F.greatest(F.max("outer_block_bytes"), small_block_bytes),
            )
            tile_members = union_all(
                [
                    _replicate_across_blocks(inner_members, "outer_block"),
                    _replicate_across_blocks(
                        lookup_join(outer_members, block_stats, "hub"), "block"
                    ),
                ]
            )
            labelled = labelled.union(materialize(self._group_tiles(tile_members)))
        return labelled.where("root < doc_id").select(
            F.col("root").alias("src"), F.col("doc_id").alias("dst")
        )

    def _group_tiles(self, tile_members: DataFrame) -> DataFrame:
        """Label each row with its component's `root` within the tile and whether it is connected to the hub (`with_hub`)."""
        width, percent = self._width, self._percent

        def label_components(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            roots = ids[find_components(tile["text"].combine_chunks(), width, percent)]
            in_hub_component = np.isin(roots, roots[ids == tile["hub"].to_numpy()])
            return (
                tile.drop_columns("text")
                .append_column("root", [roots])
                .append_column("with_hub", [in_hub_component])
            )

        tile_docs = self._with_texts(
            tile_members.select("doc_id", *_TILE_KEYS, "blocks", "n_bytes")
        )
        schema = f"{tile_docs.drop('text').schema.toNullable().toDDL()}, root bigint, with_hub boolean"
        return tile_docs.groupBy(*_TILE_KEYS).applyInArrow(label_components, schema)

    def _with_texts(self, tile_members: DataFrame) -> DataFrame:
        return self._texts.join(
            broadcast_if_small(*materialize_with_metric(tile_members, F.count("*"))),
            "doc_id",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each `JaccardJoin` component, preserving all columns."""
    join = JaccardJoin(docs, width, percent)
    duplicates = join.components().where("component_id < doc_id").select("doc_id")
    duplicate_ids, n_duplicates = materialize_with_metric(duplicates, F.count("*"))
    return join.docs.join(
        broadcast_if_small(duplicate_ids, n_duplicates),
        join.docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )


def choose_size_boundary(prefixes: DataFrame, percent: int) -> int:
    """Choose the minimum size of a large set that minimizes the join cost, estimated from a histogram of set sizes."""
    prefix_length = F.size("prefix").cast("double")
    histogram = prefixes.groupBy(
        F.floor(F.log(_SIZE_STEP, "n_shingles")).alias("step")
    ).agg(
        F.max("n_shingles"),
        F.sum(_ROW_COST * prefix_length * (prefix_length - 1) / 2),
        F.sum(_ROW_COST * (prefix_length - 1) + F.col("list_entries")),
    )
    _, sizes, enumeration_costs, scan_costs = (
        np.array(histogram.collect(), float).reshape(-1, 4).T
    )

    def estimate_cost(boundary: float) -> float:
        return (
            enumeration_costs[sizes < boundary].sum()
            + scan_costs[100 * sizes >= percent * boundary].sum()
        )

    return int(min(sorted([0, *(sizes + 1)]), key=estimate_cost))


def _build_postings(prefixes: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Build the posting list entries for each set. `reach` is its maximum overlap with a set first matched in that list.

    Small sets that may be similar to a large set are also added to the single-shingle lists, but don't scan them.
    """
    shingles = prefixes.select("*", F.posexplode("prefix").alias("position", "shingle"))
    entries = shingles.withColumn("reach", F.expr("n_shingles - n_unique - position"))
    is_large = F.col("n_shingles") >= boundary
    pairs = entries.where(~is_large).withColumn(
        "earlier", F.explode(F.slice("prefix", 1, "position"))
    )
    pair_postings = pairs.withColumns(
        {
            "list": F.xxhash64("earlier", "shingle"),
            "reach": F.col("reach") + 1,
            "scans": F.lit(True),
        }
    )
    singles = entries.where(
        f"100 * n_shingles >= {percent * boundary}L AND position < size(prefix) - 1"
    )
    single_postings = singles.withColumns({"list": F.col("shingle"), "scans": is_large})
    columns = ("list", "scans", "reach", "doc_id", "n_shingles", "n_unique", "n_bytes")
    return pair_postings.select(*columns).union(single_postings.select(*columns))


def _build_neighbourhoods(postings: DataFrame, percent: int) -> DataFrame:
    """Return the members of each `hub`. For any two linked sets, either one is the other's hub or they share a hub."""
    hub = F.min_by(
        "doc_id", F.struct(F.col("n_unique") / F.col("n_shingles"), "doc_id")
    ).alias("hub")
    has_candidates = (F.bool_or("scans") & (F.count("*") > 1)).alias("is_met")
    list_hubs = (
        postings.groupBy("list")
        .agg(hub, F.min("n_shingles").alias("smallest"), has_candidates)
        .where("is_met")
    )
    entries = lookup_join(postings, list_hubs, "list", "inner").where("doc_id <> hub")
    candidates = entries.where(
        f"reach * {100 + percent} >= {percent} * (n_shingles + smallest)"
    )
    return materialize(candidates.select("hub", "doc_id", "n_bytes").distinct())


def _assign_blocks(
    members: DataFrame, block_col: str, block_bytes: Column | int
) -> tuple[DataFrame, DataFrame]:
    """Hash members into blocks. Return each hub's block count and mean block size, and the members with their block."""
    total_bytes = F.sum(F.col("n_bytes") + _ROW_BYTES)
    n_blocks = F.least(F.ceil(total_bytes / block_bytes), F.count("*"))
    block_stats = members.groupBy("hub").agg(
        n_blocks.alias(f"{block_col}s"),
        (total_bytes / n_blocks).alias(f"{block_col}_bytes"),
    )
    return block_stats, lookup_join(members, block_stats, "hub").withColumn(
        block_col, F.pmod(F.xxhash64("doc_id"), f"{block_col}s")
    )


def _replicate_across_blocks(members: DataFrame, block_col: str) -> DataFrame:
    return members.withColumn(
        block_col, F.explode(F.expr(f"sequence(0L, {block_col}s - 1)"))
    )
