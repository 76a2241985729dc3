"""Near-duplicate document clustering with bottom-k MinHash.

1. Sketch each text with a single hash function, and collapse documents with identical shingle sets into one node.
2. Build an inverted index on each node's rarest sketch hashes (prefix filtering), using enough of them that any two
   sufficiently similar sketches share a posting list. Boilerplate shingles are indexed only if a text has little else.
3. In a first pass, compare each node with one likely match, which merges clusters of any size in linear time.
4. In a second pass, compare nodes that share a posting list but are still in different components, so no edge is
   missed. These comparisons run in tiles of bounded size.

An edge must pass the union-sketch estimate and then an exact Jaccard check. Candidate pairs never leave a task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablecast.llm.arrays import flatten
from tablecast.llm.components import EDGE_SCHEMA, connected_components, with_component
from tablecast.llm.frames import (
    Materializer,
    column,
    map_groups,
    possibly_in,
    release_memory,
    text_or_empty,
    temp_column_name,
    with_computed_columns,
)
from tablecast.llm.sketches import SKETCH_SCHEMA, SimilarityConfig
from tablecast.llm.texts import WORD_PATTERN
from tablecast.operators.skew import attach
from tablecast.runtime import materialize_lookup, scratch_tables

BLOCK_ROWS = 256
BROADCAST_VALUES = 1 << 14
_RARE_COUNT = 64
_SHINGLES_PER_ROW = 2048
_SCREENED_SCHEMA = (
    "value long, node long, n_shingles long, bitmap binary, head long, partner long"
)
_MEMBER_SCHEMA = "family long, node long, n_shingles long, component long"


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns the integer ``key``, ``n_shingles``, ``component_id`` (the smallest key in the cluster) and ``kept``. Other
    input columns are dropped.

    Words are compared with A-Z lowercased. Rows with no words or a null key match nothing and are kept. Rows that
    share a key form one node, and all of them are returned. A task holds about twice ``block_rows`` members of any one
    posting list or group, each with the distinct texts for its key.
    """
    docs = docs.select(
        column(key).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            with_computed_columns(
                docs, config.sketch, SKETCH_SCHEMA, F.col("text")
            ).drop("text")
        )
        is_eligible = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        sketch_aggs = (
            first(name).alias(name) for name in ("n_shingles", "sketch", "bitmap")
        )
        nodes = store(
            sketches.filter(is_eligible)
            .groupBy("digest")
            .agg(F.min("id").alias("node"), *sketch_aggs)
        )
        duplicate_ids = store(
            sketches.filter(is_eligible).groupBy("id").count().filter("count > 1")
        )
        texts = _deduplicate_texts(docs, duplicate_ids).withColumnRenamed("id", "node")
        components = _NearDuplicateSearch(texts, config, block_rows, store).components(
            nodes
        )

        clusters = with_component(
            nodes.select("digest", "node"), components, "node", "component_id"
        )
        eligible = attach(
            sketches.filter(is_eligible).select("id", "n_shingles", "digest"),
            clusters,
            ["digest"],
        )
        ineligible = sketches.filter(~is_eligible).select("id", "n_shingles", "id")
        result = eligible.select(
            F.col("id").alias(key), "n_shingles", "component_id"
        ).union(ineligible)
        return materialize_lookup(
            result.withColumn("kept", column(key).eqNullSafe(F.col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns, deduplicated by key and text.

    Documents that belong to no cluster are not shuffled.
    """
    node_col = temp_column_name()
    kept_col = temp_column_name()
    hash_col = temp_column_name()
    key_stats = find_near_duplicates(docs, config, key, text).groupBy(
        column(key).alias(node_col)
    )
    key_stats = key_stats.agg(bool_or("kept").alias(kept_col), count("*").alias("rows"))
    affected = materialize_lookup(
        key_stats.filter(~F.col(kept_col) | (F.col("rows") > 1)).drop("rows")
    )
    keyed = docs.withColumn(node_col, column(key).cast("long"))
    retained = attach(
        possibly_in(keyed, affected, node_col),
        affected.filter(~F.col(kept_col)),
        [node_col],
        "left_anti",
        keyed,
    )
    deduped = (
        retained.withColumn(hash_col, sha2(text_or_empty(text), 256))
        .dropDuplicates([node_col, hash_col])
        .drop(hash_col)
    )
    return (
        possibly_in(keyed, affected, node_col, "left_anti")
        .unionByName(deduped)
        .drop(node_col)
    )


def _deduplicate_texts(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would all land in one tile. Only texts for ``duplicate_ids`` are shuffled."""
    if duplicate_ids.isEmpty():
        return docs
    return possibly_in(docs, duplicate_ids, "id", "left_anti").union(
        possibly_in(docs, duplicate_ids, "id").distinct()
    )


def _with_frequent_hashes(
    nodes: DataFrame, node_hashes: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Add a ``common`` column with the rows of ``frequent`` that match the node's sketch, by ascending count.

    The most frequent hashes, shared by every member of a large cluster, are looked up map-side. Only those beyond the
    top :data:`BROADCAST_VALUES` are joined, at the cost of one shuffled row per node that contains them.
    """
    top_hashes = frequent.orderBy(desc("count")).limit(BROADCAST_VALUES + 1).toArrow()
    count_cutoff = (
        top_hashes["count"][-1].as_py() if len(top_hashes) > BROADCAST_VALUES else 0
    )
    top_hashes = top_hashes.filter(pc.field("count") > count_cutoff)
    entries = pa.StructArray.from_arrays(
        [col.combine_chunks() for col in top_hashes.columns], frequent.columns
    )

    def look_up_hashes(sketches: pa.Array) -> pa.Array:
        release_memory()
        values, offsets = flatten(sketches)
        indices = pc.index_in(pa.array(values), entries.field("value"))
        match_positions = np.flatnonzero(
            indices.is_valid().to_numpy(zero_copy_only=False)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(match_positions, offsets), entries.take(indices.drop_null())
        )

    matches = arrow_udf(
        look_up_hashes, "array<struct<count: long, value: long, head: long>>"
    )("sketch")
    if count_cutoff:
        remaining = frequent.filter(F.col("count") <= count_cutoff)
        joined = attach(
            possibly_in(node_hashes, remaining, "value"),
            remaining,
            ["value"],
            "inner",
            node_hashes,
        )
        by_node = joined.groupBy("node").agg(
            collect_set(struct(*frequent.columns)).alias("common")
        )
        nodes = nodes.join(by_node, "node", "left")
        matches = concat(matches, coalesce("common", array()))
    return nodes.withColumn("common", sort_array(matches))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    texts: DataFrame
    resemblance: SimilarityConfig
    block_rows: int
    store: Materializer

    def components(self, nodes: DataFrame) -> DataFrame:
        screened = map_groups(
            self._postings(nodes), "tile", self.resemblance.screen, _SCREENED_SCHEMA
        )
        # A posting with no candidate match can be dropped, unless its list spans multiple blocks.
        candidates = self.store(
            screened.filter("partner IS NOT NULL OR head IS NOT NULL")
        )
        components = connected_components(
            self._confirmed(self._likely_groups(candidates))
        )
        remaining = self._unsettled_groups(candidates, components)
        if remaining.isEmpty():
            return components
        edges = self._confirmed(remaining)
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    def _postings(self, nodes: DataFrame) -> DataFrame:
        """Build posting lists in tiles of bounded size. For a multi-tile list, ``head`` is its smallest node."""
        node_hashes = nodes.select("node", explode("sketch").alias("value"))
        head = when(count("*") > self.block_rows, F.min("node"))
        counts = node_hashes.groupBy("value").agg(
            count("*").alias("count"), head.alias("head")
        )
        frequent = self.store(
            counts.filter(F.col("count") > min(_RARE_COUNT, self.block_rows))
        )

        size = self.resemblance.sketch_size
        percent = self.resemblance.percent
        overlap = self.resemblance.least_overlap
        min_shared = f"IF(100 * n_shingles <= {percent * size}, ({percent} * n_shingles + 99) DIV 100, {overlap})"
        rare_sql = "transform(array_except(sketch, common.value), value -> struct(1L count, value, bigint(NULL) head))"
        frequent_sql = "filter(common, entry -> array_contains(sketch, entry.value))"
        prefix = expr(
            f"slice(concat({rare_sql}, {frequent_sql}), 1, CAST(size(sketch) - {min_shared} + 1 AS INT))"
        )
        ranked = _with_frequent_hashes(
            nodes, node_hashes, frequent.select("count", "value", "head")
        )
        block = pmod(xxhash64("node", "value"), ceil(F.col("count") / self.block_rows))
        postings = ranked.select(
            "node",
            F.col("node").alias("component"),
            "n_shingles",
            "bitmap",
            inline(prefix),
        )
        return postings.withColumn("tile", F.col("value").bitwiseXOR(block)).drop(
            "count"
        )

    def _likely_groups(self, candidates: DataFrame) -> DataFrame:
        """Group each node with its smallest candidate match.

        In a multi-tile posting list, a node that is smaller than its match is grouped with the list's ``head``.
        """
        min_matches = (
            candidates.filter("partner < node")
            .groupBy("node")
            .agg(F.min("partner"), F.max("n_shingles"))
        )
        cross_tile = candidates.filter("partner > node AND head < node").select(
            "node", "head", "n_shingles"
        )
        assignments = min_matches.union(cross_tile).toDF("node", "family", "n_shingles")
        members = assignments.select(
            "family", explode(array("node", "family")).alias("node"), "n_shingles"
        )
        members = members.groupBy("family", "node").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        return self.store(
            members.selectExpr("*", "node AS component", "node = family AS stray")
        )

    def _unsettled_groups(
        self, candidates: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return nodes with a candidate in another component, grouped by their posting list's largest component."""
        postings = with_component(
            candidates.drop("partner", "head"), components, "node", "component"
        )
        sizes = postings.groupBy("value", "component").count().groupBy("value")
        largest = sizes.agg(
            expr("min(struct(-count, component)).component AS family"),
            count("*").alias("parts"),
        )
        largest = self.store(largest.filter("parts > 1").drop("parts"))
        unresolved = self.store(
            attach(postings, largest, ["value"], "inner", candidates)
        )
        tiles = self._tiles(
            unresolved.withColumn("stray", expr("component <> family")), "value", lit(1)
        )
        screened = map_groups(
            tiles, "tile", self.resemblance.screen, _MEMBER_SCHEMA + ", partner long"
        )
        members = screened.filter("partner IS NOT NULL").drop("partner").distinct()
        return self.store(members.withColumn("stray", expr("component <> family")))

    def _confirmed(self, members: DataFrame) -> DataFrame:
        """Return the verified edges within each candidate group (``family``). Only member texts are shuffled."""
        texts = possibly_in(self.texts, members, "node").filter(
            F.col("text").rlike(WORD_PATTERN)
        )
        tiles = self._tiles(
            members, "family", greatest(F.col("n_shingles") / _SHINGLES_PER_ROW, lit(1))
        )
        tiles_with_text = tiles.join(texts, "node").select(
            "tile", "node", "component", "text"
        )
        return self.store(
            map_groups(tiles_with_text, "tile", self.resemblance.confirm, EDGE_SCHEMA)
        )

    def _tiles(self, rows: DataFrame, group: str, weight: Column) -> DataFrame:
        """Replicate rows into two-block tiles so each row flagged ``stray`` is paired with all others in its group.

        Flagged rows take the first blocks. Unflagged rows need not be compared with each other, so the work is linear
        when few rows are flagged.
        """
        totals = (
            F.sum(when(condition, weight).otherwise(0))
            for condition in (F.col("stray"), ~F.col("stray"))
        )
        flagged_blocks, other_blocks = (
            greatest(ceil(total / self.block_rows), lit(1)) for total in totals
        )
        sizes = rows.groupBy(group).agg(
            flagged_blocks.alias("strays"), other_blocks.alias("others")
        )
        sized = attach(
            rows, self.store(sizes.filter("strays + others > 2")), [group]
        ).fillna(1, ["strays", "others"])
        block = expr(
            "IF(stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), others))"
        )
        blocks_to_compare = expr(
            "array_remove(sequence(0, IF(stray, strays + others, strays) - 1), block)"
        )
        paired = sized.withColumn("block", block).withColumn(
            "met", explode(blocks_to_compare)
        )
        tile = xxhash64(group, least("block", "met"), greatest("block", "met"))
        return paired.select(*rows.columns, tile.alias("tile"))
