"""Exact Jaccard self-join on word shingles, and clustering of the resulting near duplicates.

1. Collapse exact duplicates into one *node* and count the length of each posting list in the partition filter.
2. Probe the shortest posting lists for each node. Most nodes have no candidates and are pruned here.
3. Merge overlapping probed lists into *cells*, so a text is shuffled once per cell rather than once per list.
4. Verify each cell's candidates against the actual words, in blocks that fit in a task.

Clustering skips nodes that are already connected, so a million near duplicates need about a million
comparisons rather than a quadratic number.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    min_by,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marginloom.llm.arrays import to_list_array, lengths_to_offsets
from marginloom.llm.census import BucketedCounter
from marginloom.llm.components import connected_components
from marginloom.llm.frames import materialize, unique_column_name
from marginloom.llm.pigeonhole import PartitionSignatures
from marginloom.llm.shards import (
    NULL_ID_SENTINEL,
    SHARD_BYTES,
    Shard,
    ShardedCorpus,
    text_digest,
)
from marginloom.llm.shingles import hashed_shingles, dictionary_encoded_shingles
from marginloom.operators.relational import join_lookup, disable_broadcast
from marginloom.sources.scratch import checkpoint, scratch_folder

_NODE_SCHEMA = """digest binary, doc_id long, text binary, node long, n_shingles long,
    postings array<struct<signature: long, holds: tinyint, wants: tinyint>>"""
_EDGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "partner": pa.int64(), "similarity": pa.float64()}
)
_SIGNATURES_PER_BYTE = 0.3


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose sets of `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    Null texts and texts with no words match nothing, not even exact duplicates. Each row is matched on its
    own text, even if its id is null or duplicated. `shard_bytes` and `block_bytes` control task sizes and
    do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    shard_bytes: int = SHARD_BYTES
    block_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest id in the row's connected component."""
        return _propagate_to_duplicates(
            docs, self._groups_of_texts(docs), "component_id"
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and the documents with their `representative_id`.

        Pairs have columns `doc_id`, `partner_id` and `similarity`, with each text represented by its
        smallest id. The number of pairs is quadratic in the size of a cluster, a cost that `groups` avoids.
        """
        with self._candidates(docs) as (nodes, members):
            tiles = self._against_cell(
                members.withColumns({"root": col("node"), "asks": lit(True)})
            )
            edges = self._verify(tiles, every_pair=True).distinct()
            for node_col, id_col in (("node", "first"), ("partner", "second")):
                edges = join_lookup(
                    edges,
                    nodes.select("node", "doc_id").toDF(node_col, id_col),
                    [node_col],
                )
            ids = array_sort(array("first", "second"))
            edges = edges.select(
                ids[0].alias("doc_id"), ids[1].alias("partner_id"), "similarity"
            )
            by_digest = nodes.select(
                "digest", "n_shingles", col("doc_id").alias("representative_id")
            )
            membership = _propagate_to_duplicates(
                docs, materialize(by_digest, "representatives"), "representative_id"
            )
            return materialize(edges, "near-duplicate-links"), membership

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each cluster, preserving the input columns.

        If several rows share that id, or all ids are null, ties are broken by text and then the other columns.
        """
        payload_col = unique_column_name(docs, "original")
        packed = docs.select(
            "doc_id", "text", struct("*").dropFields("text").alias(payload_col)
        )
        clustered = _propagate_to_duplicates(
            packed, self._groups_of_texts(packed, "root"), "component_id"
        )
        deduplicated = clustered.where(col("doc_id").eqNullSafe(col("component_id")))
        # Only duplicate ids can tie, and checking for them is far cheaper than shuffling the texts again.
        if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
            first_row = min_by(
                struct("text", payload_col),
                struct("text", col(payload_col).cast("string")),
            )
            deduplicated = (
                deduplicated.groupBy("root", "doc_id")
                .agg(first_row.alias("first"))
                .select("first.*")
            )
        return deduplicated.select(
            [
                name if name == "text" else col(payload_col)[name].alias(name)
                for name in docs.columns
            ]
        )

    def _groups_of_texts(self, docs: DataFrame, *extra_cols: str) -> DataFrame:
        """Return `n_shingles`, `component_id` and optionally the component's `root` node per `digest`."""
        with self._candidates(docs) as (nodes, members):
            roots = self._components(members)
            nodes = join_lookup(nodes, roots, ["node"], "left").withColumn(
                "root", coalesce("root", "node")
            )
            min_ids = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
            by_digest = join_lookup(nodes, min_ids, ["root"]).select(
                "digest", "n_shingles", "component_id", *extra_cols
            )
            return materialize(by_digest, "near-duplicate-groups")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @contextmanager
    def _candidates(self, docs: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield all nodes and the cell members (`cell`, its number of `blocks`, `node` and `text`)."""
        shards = ShardedCorpus.of(docs, self.shard_bytes)
        signatures_per_byte = _SIGNATURES_PER_BYTE * max(
            1, (1 - self.threshold) * 4 / self.threshold
        )
        counter = BucketedCounter.for_about(
            signatures_per_byte * shards.total_bytes, shards
        )

        def compute_signatures(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
            signatures = PartitionSignatures(
                hashed_shingles(shard.texts["text"], self.shingle_words), self._ratio
            )
            return signatures.wholes, signatures.deletions

        counts = counter.take(shards, compute_signatures)
        with scratch_folder(docs.sparkSession, "jaccard-join") as temp_dir:
            nodes = shards.visit_with(
                counts,
                lambda shard, shard_counts: self._probe(shard, counter, shard_counts),
                _NODE_SCHEMA,
            )
            nodes = materialize(
                nodes.withColumn("doc_id", nullif("doc_id", lit(NULL_ID_SENTINEL))),
                "nodes",
                temp_dir,
            )
            texts = disable_broadcast(
                nodes.where(col("text").isNotNull()).select("node", "text")
            )
            members = join_lookup(
                _cells(nodes.select("node", inline("postings"))), texts, ["node"]
            )
            block_counts = members.groupBy("cell").agg(
                self._block_count().alias("blocks")
            )
            yield nodes.drop("text", "postings"), materialize(
                join_lookup(members, block_counts, ["cell"]), "members", temp_dir
            )

    def _probe(
        self, shard: Shard, counter: BucketedCounter, shard_counts: pa.Table
    ) -> pa.Table:
        """Return a shard's nodes and their postings. `text` is null for nodes without postings."""
        shingle_sets = hashed_shingles(shard.texts["text"], self.shingle_words)
        signatures = PartitionSignatures(shingle_sets, self._ratio)
        posting_counts, *fields = signatures.postings(
            counter.counts(shard_counts, signatures.wholes),
            counter.counts(shard_counts, signatures.deletions),
        )
        postings = pa.StructArray.from_arrays(fields, ["signature", "holds", "wants"])
        return pa.table(
            {
                "digest": shard.texts["digest"],
                "doc_id": shard.texts["doc_id"],
                "text": pc.if_else(posting_counts > 0, shard.texts["text"], None),
                "node": (shard.number << 32) + np.arange(len(posting_counts)),
                "n_shingles": shingle_sets.sizes,
                "postings": to_list_array(postings, posting_counts),
            }
        )

    def _block_count(self) -> Column:
        """Return an aggregate for the block count, capped so very long texts average about four per block."""
        blocks_by_size = ceil(F.sum(length("text") + 128) / self.block_bytes)
        return least(blocks_by_size, ceil(count("*") / 4))

    def _components(self, members: DataFrame) -> DataFrame:
        """Find connected components in two passes.

        First compare nodes within each block, then compare nodes outside a cell's largest component
        against the entire cell.
        """
        # Hash into blocks with two different salts so a cluster of near duplicates is connected across blocks.
        salts = explode(sequence(lit(0), (col("blocks") > 1).cast("int")))
        blocks = members.withColumn("row", salts).withColumns(
            {
                "column": pmod(xxhash64("node", "row"), "blocks"),
                "root": col("node"),
                "asks": lit(True),
            }
        )
        roots = connected_components(self._verify(blocks).drop("similarity"))

        multi_block = members.where("blocks > 1")
        if multi_block.isEmpty():
            return roots
        multi_block = join_lookup(multi_block, roots, ["node"], "left").withColumn(
            "root", coalesce("root", "node")
        )
        main_root = F.max(struct("count", "root"))["root"].alias("main")
        main_roots = (
            multi_block.groupBy("cell", "root").count().groupBy("cell").agg(main_root)
        )
        multi_block = checkpoint(
            join_lookup(multi_block, main_roots, ["cell"]).withColumn(
                "asks", expr("root != main")
            )
        )
        extra_edges = self._verify(self._against_cell(multi_block)).drop("similarity")
        return connected_components(roots.union(extra_edges))

    def _against_cell(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each block of probe rows (`asks` is true) with every block of the same cell."""

        def hash_to_block(count_col: str) -> Column:
            return array(pmod(xxhash64("node"), count_col))

        def list_block_ids(count_col: str) -> Column:
            return sequence(lit(0), col(count_col) - 1)

        def assign_tiles(
            df: DataFrame, tile_rows: Column, tile_columns: Column
        ) -> DataFrame:
            return df.withColumn("row", explode(tile_rows)).withColumn(
                "column", explode(tile_columns)
            )

        probe_block_counts = (
            members.where("asks")
            .groupBy("cell")
            .agg(self._block_count().alias("asking_blocks"))
        )
        members = join_lookup(members, probe_block_counts, ["cell"])
        probes = assign_tiles(
            members.where("asks"),
            hash_to_block("asking_blocks"),
            list_block_ids("blocks"),
        )
        candidates = assign_tiles(
            members.withColumn("asks", lit(False)),
            list_block_ids("asking_blocks"),
            hash_to_block("blocks"),
        )
        return probes.unionByName(candidates)

    def _verify(self, tiles: DataFrame, every_pair: bool = False) -> DataFrame:
        tile_keys = ["cell", "row", "column"]
        return (
            tiles.select(*tile_keys, "root", "asks", "text")
            .groupBy(tile_keys)
            .applyInArrow(
                lambda tile: self._links(tile, every_pair),
                from_arrow_schema(_EDGE_SCHEMA),
            )
        )

    def _links(self, tile: pa.Table, every_pair: bool) -> pa.Table:
        """Return the edges between roots in a tile.

        With `every_pair`, emit all matching pairs. Otherwise link each root to the smallest in its component.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        shingles, sizes = dictionary_encoded_shingles(tile["text"], self.shingle_words)
        shingles = shingles.astype(np.intp)
        offsets = lengths_to_offsets(sizes)
        roots = tile["root"].to_numpy()
        components = roots.copy()
        in_probe = np.zeros(shingles.max() + 1, bool)
        edges = []
        for probe in np.flatnonzero(tile["asks"].to_numpy()):
            is_candidate = (sizes * denominator >= sizes[probe] * numerator) & (
                sizes * numerator <= sizes[probe] * denominator
            )
            is_candidate &= (
                roots > roots[probe] if every_pair else components != components[probe]
            )
            if not is_candidate.any():
                continue
            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            overlaps = np.add.reduceat(in_probe[shingles], offsets[:-1], dtype=np.int64)
            in_probe[probe_shingles] = False
            union_sizes = sizes + sizes[probe] - overlaps
            matches = np.flatnonzero(
                is_candidate & (overlaps * denominator >= union_sizes * numerator)
            )
            if every_pair:
                edges.append(
                    [
                        np.full(len(matches), roots[probe]),
                        roots[matches],
                        (overlaps / union_sizes)[matches],
                    ]
                )
            else:
                to_merge = components[np.append(matches, probe)]
                components[np.isin(components, to_merge)] = to_merge.min()
        root_changed = components != roots
        edges.append(
            [
                roots[root_changed],
                components[root_changed],
                np.full(root_changed.sum(), np.nan),
            ]
        )
        return pa.table(
            [np.concatenate(column) for column in zip(*edges)], schema=_EDGE_SCHEMA
        )


def _cells(postings: DataFrame) -> DataFrame:
    """Merge the probed posting lists into cells so that every candidate pair shares a cell.

    Each list is identified by its smallest node and assigned to the smallest list id among its nodes' lists.
    A single propagation step merges the lists of a near-duplicate cluster without chaining unrelated clusters.
    """
    posting_lists = (
        postings.groupBy("signature")
        .agg(
            bit_or("wants").alias("wanted"),
            F.min("node").alias("list"),
            F.max("node").alias("last"),
        )
        .where("wanted != 0 AND list != last")
        .drop("last")
    )
    list_members = join_lookup(
        postings, disable_broadcast(posting_lists), ["signature"]
    )
    list_members = checkpoint(
        list_members.where("wants != 0 OR (holds & wanted) != 0")
        .select("list", "node")
        .distinct()
    )
    min_list_ids = list_members.groupBy("node").agg(F.min("list").alias("least"))
    list_to_cell = (
        join_lookup(list_members, min_list_ids, ["node"])
        .groupBy("list")
        .agg(F.min("least").alias("cell"))
    )
    return (
        join_lookup(list_members, list_to_cell, ["list"])
        .select("cell", "node")
        .distinct()
    )


def _propagate_to_duplicates(
    docs: DataFrame, by_digest: DataFrame, group_id_col: str
) -> DataFrame:
    """Join `n_shingles` and `group_id_col` on the text digest. Rows without shingles use their own id."""
    digest_col = unique_column_name(docs, "digest")
    keyed = docs.drop("n_shingles", group_id_col).withColumn(digest_col, text_digest())
    group_id = when(col("n_shingles") > 0, col(group_id_col))
    joined = join_lookup(
        keyed, by_digest.withColumnRenamed("digest", digest_col), [digest_col], "left"
    )
    return joined.withColumn(
        group_id_col, coalesce(group_id, col("doc_id").cast("long"))
    ).drop(digest_col)
