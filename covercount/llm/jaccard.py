"""Exact Jaccard self-join on word shingles, implemented as a T-occurrence search.

1. Deduplicate identical shingle sets, keeping the smallest id as the *original*.
2. Apply a count filter to each set's prefix (its lowest hashes) to prune originals with no match.
3. Build a full inverted index for the remaining *candidates*. Shingles with the same posting list
   are merged into one weighted *term*, so near-duplicates reduce to a few terms.
4. Partition the candidates. Two similar sets must share one of their rarest terms, so documents
   containing such a term are assigned to a *block*, keyed by the smallest id in its posting list.
   Large blocks are split into *cells* of bounded size.
5. Run DivideSkip in each cell to find the documents that meet the required overlap.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    every,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from covercount.llm.arrays import to_list_array, lengths_to_offsets
from covercount.llm.columns import unused_column_name
from covercount.llm.components import find_connected_components
from covercount.llm.divide_skip import InvertedIndex
from covercount.llm.shingles import build_shingle_sets
from covercount.llm.tasks import with_arrow_columns, sanitize_text
from covercount.operators.joins import broadcast_if_small, skew_safe_join, union_by_name
from covercount.storage.scratch import (
    Workspace,
    dropping_shuffle_files,
    materialize,
    open_workspace,
)

_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})


def find_jaccard_components(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, cell_size: int = 64
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row, with only ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the connected component) and ``original_id`` (the smallest id with an identical
    set). Documents already known to be connected are not compared, so a large cluster of
    near-duplicates takes linear time. ``cell_size`` is the mean number of documents searched
    together and only affects performance.

    A text that is null or has no words has no shingles and forms a singleton component. Long texts
    are not truncated. Rows with the same id are treated as one document and get the same result.
    A row with a null id matches nothing and has a null component. Empty input gives empty output.
    """
    with _prepare_join(docs, threshold, width, cell_size) as (join, membership, blocks):
        components = join.connect(blocks).toDF("original_id", "component_id")
    return skew_safe_join(membership, components, ["original_id"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "original_id").alias("component_id"),
        "original_id",
    )


def find_jaccard_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, cell_size: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of originals (``a`` < ``b``, ``similarity``) and a membership table.

    The membership table maps each ``doc_id`` to its ``n_shingles`` and ``original_id``. Edge cases
    are handled as in ``find_jaccard_components``, which is preferable when only the clusters are
    needed.
    """
    with _prepare_join(docs, threshold, width, cell_size) as (join, membership, blocks):
        singletons = blocks.withColumns({"group": col("doc_id"), "is_stray": lit(True)})
        pairs = join.search(join.grid(singletons), skip_connected=False)
        return materialize(pairs.distinct()), membership


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one row per Jaccard component, choosing the smallest id. Null ids are always kept."""
    components = find_jaccard_components(docs, threshold, width).where(
        "doc_id IS NOT NULL"
    )
    ids = components.groupBy("doc_id").agg(
        every(col("doc_id") == col("component_id")).alias("is_first"),
        F.count("*").alias("rows"),
    )
    ids = materialize(ids.where("NOT is_first OR rows > 1"))
    join_key = unused_column_name(docs)

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(ids_df.select(col("doc_id").alias(join_key)))
        return docs.join(keys, col("doc_id") == col(join_key), how)

    deduplicated = filter_by_ids(ids.where("is_first"), "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return filter_by_ids(ids, "left_anti").union(deduplicated)


@contextmanager
def _prepare_join(
    docs: DataFrame, threshold: float, width: int, cell_size: int
) -> Iterator[tuple[_DistributedSimilarityJoin, DataFrame, DataFrame]]:
    """Run steps 1 to 4 and yield the join, the membership table and the candidate blocks."""
    if not 0 < threshold <= 1 or width < 1 or cell_size < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and width and cell_size must be positive"
        )
    texts = docs.select(col("doc_id").cast("long"), "text")
    with open_workspace(docs.sparkSession) as workspace, dropping_shuffle_files(
        docs.sparkSession
    ):
        join = _DistributedSimilarityJoin(
            workspace, _LocalSimilarityJoin(Fraction(str(threshold)), width), cell_size
        )
        membership, candidates = join.find_suspects(texts)
        yield join, membership, join.deal_into_blocks(
            texts.join(candidates, "doc_id", "semi")
        )


@dataclass(frozen=True)
class _LocalSimilarityJoin:
    """Similarity join steps that run locally within a Spark task."""

    threshold: Fraction
    width: int

    def is_reached(
        self, overlap: Column | int, size_sum: Column | int
    ) -> Column | bool:
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic."""
        union = size_sum - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each shingle set's size, fingerprint and prefix of ``lowest`` hashes.

        ``spare`` is the number of prefix hashes that may be unshared. At most
        ``size - min_overlap`` of a set's shingles are missing from any similar set, so a prefix
        that is ``k`` longer contains the ``k`` lowest shingles of their intersection.
        """
        sets = build_shingle_sets(texts, self.width)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlap = self._least_overlap(sizes)
        prefix_lengths = np.minimum(
            sizes, sizes - min_overlap + self._listed_in_common(sizes)
        )
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        return {
            "n_shingles": sizes,
            "fingerprint": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "lowest": to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
            "spare": prefix_lengths - self._listed_in_common(min_overlap),
        }

    def whole_sets(self, texts: pa.Array) -> dict:
        """Return each text's full set of ``shingles`` and its ``size``."""
        sets = build_shingle_sets(texts, self.width)
        sizes = [len(shingles) for shingles in sets]
        return {
            "size": sizes,
            "shingles": to_list_array(np.concatenate(sets), lengths_to_offsets(sizes)),
        }

    def links_in_cell(self, cell: pa.Table, skip_connected: bool) -> pa.Table:
        """Find similar pairs by querying and then indexing each document, smallest first."""
        cell = cell.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        ids = cell["doc_id"].to_pylist()
        sizes = cell["size"].to_pylist()
        groups = cell["group"].to_numpy().copy()
        index, pairs = InvertedIndex(), []
        for i, (doc_id, size) in enumerate(zip(ids, sizes)):
            terms, weights = (
                cell[name][i].values.to_numpy().tolist()
                for name in ("terms", "weights")
            )
            is_unconnected = groups[:i] != groups[i]
            overlap_bound = math.ceil(
                (size + sizes[0]) * self.threshold / (1 + self.threshold)
            )
            min_overlap = max(self._least_overlap(size), overlap_bound)
            query = zip(terms, weights) if is_unconnected.any() else ()
            for j, overlap in index.search(query, min_overlap, is_unconnected.item):
                if not self.is_reached(overlap, size + sizes[j]):
                    continue
                a, b = sorted((doc_id, ids[j]))
                similarity = overlap / (size + sizes[j] - overlap)
                pairs.append({"a": a, "b": b, "similarity": similarity})
                if skip_connected:
                    groups[groups == groups[j]] = groups[i]
                    is_unconnected &= groups[:i] != groups[i]
                    if not is_unconnected.any():
                        break
            index.add(i, terms)
        return pa.Table.from_pylist(pairs, _LINK_SCHEMA)

    def _least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _listed_in_common(self, size: np.ndarray) -> np.ndarray:
        return 1 + self._least_overlap(size) // 8


@dataclass(frozen=True)
class _DistributedSimilarityJoin:
    """Similarity join steps that run as DataFrame operations."""

    work: Workspace
    similarity: _LocalSimilarityJoin
    cell_size: int

    def find_suspects(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the membership table and the ids of the originals that pass the prefix filter."""
        schema = "n_shingles long, fingerprint binary, lowest array<long>, spare long"
        sketches = with_arrow_columns(
            texts, self.similarity.sketch, schema, sanitize_text()
        )
        sketches = self.work.store(sketches.drop("text"))
        can_match = expr("doc_id IS NOT NULL AND n_shingles > 0")
        by_fingerprint = sketches.where(can_match).groupBy("fingerprint")
        originals = by_fingerprint.agg(
            F.min("doc_id").alias("original_id"),
            *(first(name).alias(name) for name in ("lowest", "spare")),
        )
        membership = skew_safe_join(
            sketches, originals.select("fingerprint", "original_id"), ["fingerprint"]
        )
        original_id = when(can_match, col("original_id")).otherwise(col("doc_id"))
        membership = membership.select(
            "doc_id", "n_shingles", original_id.alias("original_id")
        )

        unshared_counts = (
            originals.select("original_id", explode("lowest").alias("shingle"))
            .groupBy("shingle")
            .agg(
                F.count("*").alias("holders"), F.min("original_id").alias("original_id")
            )
            .where("holders = 1")
            .groupBy("original_id")
            .agg(F.count("*").alias("unshared"))
        )
        candidates = (
            originals.join(unshared_counts, "original_id", "left")
            .where("coalesce(unshared, 0) <= spare")
            .select(col("original_id").alias("doc_id"))
        )
        membership = materialize(membership)
        candidates = self.work.store(candidates)
        self.work.free(sketches)
        return membership, broadcast_if_small(candidates)

    def deal_into_blocks(self, texts: DataFrame) -> DataFrame:
        """Return one row per ``block`` and document, with the document's weighted terms.

        ``is_core`` marks documents that share enough shingles to be the smaller side of a similar
        pair, so every pair includes a core document. A block's ``hub`` is the document with the
        highest fraction of shared shingles.
        """
        unique_docs = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        schema = "size long, shingles array<long>"
        sets = with_arrow_columns(
            unique_docs, self.similarity.whole_sets, schema, sanitize_text()
        )
        sets = self.work.store(sets.drop("text"))
        profiles = self.work.store(self._profiles(sets))
        self.work.free(sets)

        max_overlap, size = col("reach"), col("size")
        entries = profiles.select(
            "doc_id", "size", "terms", "weights", inline("blocks")
        )
        entries = entries.withColumn(
            "is_core", self.similarity.is_reached(max_overlap, 2 * size)
        )
        block_stats = entries.groupBy("block").agg(
            F.count("*").alias("block_size"),
            F.min(when(col("is_core"), size)).alias("smallest"),
            max_by("doc_id", struct(max_overlap / size, -size, "doc_id")).alias("hub"),
        )
        can_match = self.similarity.is_reached(max_overlap, size + col("smallest"))
        entries = skew_safe_join(
            entries, block_stats.where("block_size > 1"), ["block"], "inner"
        )
        return self.work.store(entries.where(can_match).drop("reach", "smallest"))

    def _profiles(self, sets: DataFrame) -> DataFrame:
        """Compute each document's shared ``terms``, their ``weights`` and its ``blocks``.

        A term's ``reach`` is the maximum overlap with a document that shares no rarer term.
        """
        postings = sets.select("doc_id", explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            bit_xor(xxhash64("doc_id")).alias("term"),
            F.min("doc_id").alias("block"),
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "term")
        terms = (
            skew_safe_join(
                postings, shingle_stats.where("holders > 1"), ["shingle"], "inner"
            )
            .groupBy("doc_id", "holders", "term", "block")
            .agg(F.count("*").cast("int").alias("weight"))
            .join(sets.select("doc_id", "size"), "doc_id")
            .withColumn("reach", F.sum("weight").over(frequency_window))
            .withColumn(
                "best", F.max("reach").over(Window.partitionBy("doc_id", "block"))
            )
        )
        max_overlap = col("reach")
        in_block = (max_overlap == col("best")) & self.similarity.is_reached(
            max_overlap, max_overlap + col("size")
        )
        profiles = terms.groupBy("doc_id", "size").agg(
            collect_list(struct("term", "weight")).alias("shared"),
            collect_list(when(in_block, struct("block", "reach"))).alias("blocks"),
        )
        shared = col("shared")
        return profiles.withColumns(
            {"terms": shared.term, "weights": shared.weight}
        ).drop("shared")

    def connect(self, blocks: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has a match.

        Each large block is hash-partitioned into cells twice, with different salts, and its hub is
        replicated to every cell. This connects most of a near-duplicate cluster. Documents left
        outside the block's largest component (``is_stray``) are then searched exhaustively.
        """
        cell_count = self._parts(col("block_size"))
        salt = explode(sequence(lit(1), least(cell_count, lit(2))))
        salted = blocks.withColumn("row", salt).withColumn("group", col("doc_id"))
        cell_index = pmod(xxhash64("block", "row", "doc_id"), cell_count)
        cells = union_by_name(
            salted.where("doc_id != hub").withColumn("column", cell_index),
            _replicate_rows(salted.where("doc_id = hub"), "column", cell_count),
        )
        components = materialize(
            find_connected_components(self.search(cells, skip_connected=True))
        )

        split_blocks = blocks.where(cell_count > 1).join(
            components.toDF("doc_id", "group"), "doc_id", "left"
        )
        split_blocks = self.work.store(
            split_blocks.withColumn("group", coalesce("group", "doc_id"))
        )
        unresolved_blocks, unresolved_count = self.work.store_counted(
            split_blocks.groupBy("block", "group")
            .count()
            .groupBy("block")
            .agg(
                F.max(struct("count", "group")).alias("bulk"),
                F.count("*").alias("groups"),
            )
            .where("groups > 1")
        )
        if not unresolved_count:
            return components
        split_blocks = skew_safe_join(
            split_blocks, unresolved_blocks, ["block"], "inner"
        )
        cells = self.grid(
            split_blocks.withColumn("is_stray", expr("group != bulk.group"))
        )
        pairs, pair_count = self.work.store_counted(
            self.search(cells, skip_connected=True)
        )
        if not pair_count:
            return components
        return find_connected_components(pairs.select("a", "b").union(components))

    def grid(self, blocks: DataFrame) -> DataFrame:
        """Partition blocks so that each similar pair with an ``is_stray`` document shares a cell.

        Each document is replicated down one column of its block's grid. The smaller of the
        ``is_stray`` and ``is_core`` subsets is also replicated across rows. Either would suffice,
        since every such pair includes a document from each subset.
        """
        counts = blocks.groupBy("block").agg(
            count_if("is_stray").alias("strays"), count_if("is_core").alias("cores")
        )
        members = skew_safe_join(blocks, counts, ["block"], "inner")
        is_row_side = expr("if(strays <= cores, is_stray, is_core)")
        row_count = self._parts(least("strays", "cores"))
        column_count = self._parts(col("block_size"))
        partition_hash = xxhash64("block", "doc_id")
        row_index = pmod(partition_hash, row_count)
        column_index = pmod(partition_hash, column_count)
        row_replicas = _replicate_rows(
            members.where(is_row_side), "column", column_count
        )
        return union_by_name(
            _replicate_rows(members, "row", row_count).withColumn(
                "column", column_index
            ),
            row_replicas.where(col("column") != column_index).withColumn(
                "row", row_index
            ),
        )

    def search(self, cells: DataFrame, skip_connected: bool) -> DataFrame:
        """Find the similar pairs in each cell whose documents have different ``group`` values."""
        similarity = self.similarity

        def search_cell(cell: pa.Table) -> pa.Table:
            return similarity.links_in_cell(cell, skip_connected)

        return (
            cells.select(
                "block", "row", "column", "doc_id", "group", "size", "terms", "weights"
            )
            .groupBy("block", "row", "column")
            .applyInArrow(search_cell, "a long, b long, similarity double")
        )

    def _parts(self, size: Column) -> Column:
        return ceil(size / self.cell_size)


def _replicate_rows(df: DataFrame, index_col: str, count: Column) -> DataFrame:
    """Replicate each row ``count`` times, indexed from 0. Exploding twice keeps arrays small."""
    stride, start = 1 << 16, col(index_col)
    starts = df.withColumn(index_col, explode(sequence(lit(0), count - 1, lit(stride))))
    return starts.withColumn(
        index_col, explode(sequence(start, least(start + stride, count) - 1))
    )
