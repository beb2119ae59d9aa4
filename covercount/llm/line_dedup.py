"""Deduplicate blocks of lines across documents using pairwise alignment.

Candidate pairs are found by line hash and aligned with patience diff, and their common blocks are
removed from the later document. Only hashes are shuffled until the deletions are applied. Source
documents are split into *pages* of a few lines and only pages with a shared line are joined, so a
long or frequently quoted document is not replicated in full for every candidate pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from covercount.llm.columns import WHITE_SPACE, join_lookup, unused_column_name
from covercount.llm.patience import align_with_moves
from covercount.llm.tasks import with_arrow_columns
from covercount.operators.joins import skew_safe_join
from covercount.storage.scratch import (
    dropping_shuffle_files,
    materialize,
    open_workspace,
)

LINES_PER_PAGE = 32

_BLOCKS_SCHEMA = "array<struct<first_line: int, last_line: int, source_doc_id: long>>"
_BOILERPLATE_SCHEMA = "array<struct<hash: long, source_doc_id: long>>"


def dedup_lines(
    docs: DataFrame,
    min_block_chars: int = 40,
    rare_holders: int = 8,
    drop_boilerplate: bool = False,
) -> DataFrame:
    """Remove blocks from each ``text`` that also appear in a document with a smaller ``doc_id``.

    Lines are trimmed before comparison. Blank lines are ignored when matching and are removed along
    with the preceding line. An aligned block must have at least ``min_block_chars`` characters to
    be removed, which preserves coincidental matches such as "Yes." The first document containing
    a line always keeps it.

    A line that occurs at most ``rare_holders`` times pairs a document with every earlier document
    containing it. More frequent lines would generate too many pairs, but are still covered: each
    minimal run of lines long enough to remove pairs a document with the first one containing it.

    With ``drop_boilerplate``, a line found in more than ``rare_holders`` documents is removed from
    all but the first, regardless of its length or context.

    Adds ``n_lines`` (before removal), ``n_lines_removed`` and ``removed_blocks`` (zero-based first
    and last line, and the source document id). Null or empty texts, rows with a null id and
    duplicates within a single text are left unchanged. Long texts are not truncated. Rows with the
    same id and text get the same result; if an id has several distinct texts, only the one with
    the lowest hash is processed. Empty input gives empty output.
    """
    with open_workspace(docs.sparkSession) as workspace, dropping_shuffle_files(
        docs.sparkSession
    ):
        hashed_docs = workspace.store(_hash_lines(docs))
        source_pages = _paginate_lines(hashed_docs).toDF(
            "source_doc_id", "page", "hashes"
        )
        candidates = _find_candidate_pages(
            workspace.store(_build_postings(hashed_docs, min_block_chars)), rare_holders
        )
        pages_by_doc = (
            skew_safe_join(candidates, source_pages, ["source_doc_id", "page"], "inner")
            .groupBy("doc_id")
            .agg(sort_array(collect_list(struct(*source_pages.columns))).alias("pages"))
        )
        if drop_boilerplate:
            boilerplate = _find_boilerplate(hashed_docs, min_block_chars, rare_holders)
            pages_by_doc = pages_by_doc.join(boilerplate, "doc_id", "left")
        else:
            pages_by_doc = pages_by_doc.withColumn(
                "boilerplate", lit(None).cast(_BOILERPLATE_SCHEMA)
            )
        aligned = with_arrow_columns(
            hashed_docs.join(pages_by_doc, "doc_id"),
            partial(_find_deletions, min_block_chars),
            f"is_removed array<boolean>, blocks {_BLOCKS_SCHEMA}",
            "hashes",
            "lengths",
            "pages",
            "boilerplate",
            slice_bytes=32 << 10,
        )
        deletion = struct("is_removed", "blocks").alias("found")
        key = struct("doc_id", "version").alias("key")
        deletions = materialize(aligned.where(size("blocks") > 0).select(key, deletion))
    return _apply_deletions(docs, deletions)


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per id with its line ``hashes`` and ``lengths``. Blank lines hash to null."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    line_metadata = struct(
        transform("lines", lambda line: when(line != "", xxhash64(line))).alias(
            "hashes"
        ),
        transform("lines", lambda line: F.length(line)).alias("lengths"),
    )
    return (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(*_document_key_columns(), lines.alias("lines"))
        .select("doc_id", "version", line_metadata.alias("outline"))
        .groupBy("doc_id")
        .agg(
            F.min("version").alias("version"),
            min_by("outline", "version").alias("outline"),
        )
        .select("doc_id", "version", "outline.*")
    )


def _paginate_lines(hashed_docs: DataFrame) -> DataFrame:
    """Split each document's non-blank line ``hashes`` into one row per ``page``."""
    starts = sequence(lit(1), size("filled") + 1, lit(LINES_PER_PAGE))
    pages = transform(starts, lambda start: F.slice("filled", start, LINES_PER_PAGE))
    non_blank = hashed_docs.withColumn("filled", array_compact("hashes"))
    return non_blank.select("doc_id", posexplode(pages).alias("page", "hashes"))


def _build_postings(hashed_docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Build postings for each line and for the minimal runs around short lines.

    A posting is a ``hash`` and its location (``holder``: document id and page range). Any block of
    at least ``min_block_chars`` characters is covered by the minimal runs that reach this length
    and start or end at its lines.
    """

    def make_run(
        run_hash: Column, length: Column, start: Column, end: Column
    ) -> Column:
        fields = {"hash": run_hash, "length": length, "start": start, "end": end}
        return struct(*(field.alias(name) for name, field in fields.items()))

    def line_to_run(line: Column, pos: Column) -> Column:
        page = floor(pos / LINES_PER_PAGE).cast("int")
        return make_run(line.hashes, line.lengths, page, page)

    def build_minimal_runs(direction: str) -> Column:
        def extend_run(acc: Column, line: Column) -> Column:
            run_hash = xxhash64(lit(direction), acc.hash, line.hash)
            extended = make_run(run_hash, acc.length + line.length, acc.start, line.end)
            return when(acc.length < min_block_chars, extended).otherwise(acc)

        def build_run_from(line: Column, pos: Column) -> Column:
            next_lines = F.slice(direction, pos + 2, min_block_chars)
            return when(
                line.length < min_block_chars, aggregate(next_lines, line, extend_run)
            )

        return F.filter(
            transform(direction, build_run_from), lambda r: r.length >= min_block_chars
        )

    non_blank = F.filter(arrays_zip("hashes", "lengths"), lambda line: line.lengths > 0)
    runs = concat(
        "forward", build_minimal_runs("forward"), build_minimal_runs("backward")
    )
    return (
        hashed_docs.withColumn("forward", transform(non_blank, line_to_run))
        .withColumn("backward", reverse("forward"))
        .select("doc_id", inline(runs))
        .select("hash", struct("doc_id", "start", "end").alias("holder"))
    )


def _find_candidate_pages(postings: DataFrame, rare_holders: int) -> DataFrame:
    """Return the (``source_doc_id``, ``page``) candidates to align each ``doc_id`` against."""
    counts = postings.groupBy("hash").agg(
        F.count("*").alias("holders"), F.min("holder").alias("first")
    )
    # To avoid skew, frequent hashes get one window partition per location and collect nothing.
    is_rare = col("holders") <= rare_holders
    location = col("holder")
    hash_window = Window.partitionBy("hash", when(~is_rare, location))
    rare_locations = collect_list(when(is_rare, location)).over(hash_window)
    return (
        skew_safe_join(postings, counts.where("holders > 1"), ["hash"], "inner")
        .withColumn("fellows", rare_locations)
        .withColumn("partner", explode(array_append("fellows", col("first"))))
        .where("partner.doc_id < holder.doc_id")
        .selectExpr(
            "holder.doc_id",
            "partner.doc_id AS source_doc_id",
            "explode(sequence(partner.start, partner.end)) AS page",
        )
        .distinct()
    )


def _find_boilerplate(
    hashed_docs: DataFrame, min_block_chars: int, rare_holders: int
) -> DataFrame:
    """Find each document's short, frequent lines that first appeared in an earlier document.

    Each line is returned with the id of that first document. Frequency counts documents rather
    than occurrences, so repetition within one text does not make a line boilerplate.
    """

    def is_short(line_hash: Column, line_no: Column) -> Column:
        return line_hash.isNotNull() & (get("lengths", line_no) < min_block_chars)

    short_lines = array_distinct(F.filter("hashes", is_short))
    postings = hashed_docs.select("doc_id", explode(short_lines).alias("hash"))
    counts = postings.groupBy("hash").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("source_doc_id")
    )
    return (
        skew_safe_join(
            postings, counts.where(col("holders") > rare_holders), ["hash"], "inner"
        )
        .where("source_doc_id < doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("hash", "source_doc_id")).alias("boilerplate"))
    )


def _find_deletions(min_block_chars: int, *columns: pa.Array) -> dict:
    masks, blocks = [], []
    for hashes, lengths, pages, boilerplate in zip(
        *(column.to_pylist() for column in columns)
    ):
        boilerplate_sources = {
            line["hash"]: line["source_doc_id"] for line in boilerplate or ()
        }
        sources = _find_line_sources(
            hashes, lengths, pages, boilerplate_sources, min_block_chars
        )
        masks.append([source is not None for source in sources])
        blocks.append(
            [
                (first, last, sources[first])
                for first, last in _iter_runs(sources)
                if sources[first] is not None
            ]
        )
    return {"is_removed": masks, "blocks": blocks}


def _find_line_sources(
    hashes: list[int | None],
    lengths: list[int],
    pages: list[dict],
    boilerplate_sources: dict[int, int],
    min_block_chars: int,
) -> list[int | None]:
    """Map each line to the earliest source that shares it in a block long enough to remove.

    Boilerplate lines outside such blocks fall back to their entry in ``boilerplate_sources``.
    """
    non_blank = [
        line_no for line_no, line_hash in enumerate(hashes) if line_hash is not None
    ]
    target_hashes = [hashes[line_no] for line_no in non_blank]
    positions_by_hash = defaultdict(list)
    for pos, line_hash in enumerate(target_hashes):
        positions_by_hash[line_hash].append(pos)

    sources: list[int | None] = [None] * len(hashes)
    for source, source_pages in groupby(pages, itemgetter("source_doc_id")):
        source_hashes = _stitch(source_pages)
        shared_positions = sorted(
            pos
            for line_hash in set(source_hashes)
            for pos in positions_by_hash.get(line_hash, ())
        )
        for start, end in _find_common_blocks(
            target_hashes, shared_positions, source_hashes, margin=min_block_chars
        ):
            if (
                sum(lengths[line_no] for line_no in non_blank[start:end])
                >= min_block_chars
            ):
                for line_no in non_blank[start:end]:
                    sources[line_no] = (
                        source if sources[line_no] is None else sources[line_no]
                    )
    for line_no in non_blank:
        if sources[line_no] is None:
            sources[line_no] = boilerplate_sources.get(hashes[line_no])
    for line_no in range(1, len(hashes)):
        if hashes[line_no] is None:
            sources[line_no] = sources[line_no - 1]
    return sources


def _find_common_blocks(
    target_hashes: list[int],
    shared_positions: list[int],
    source_hashes: list[int | None],
    margin: int,
) -> Iterator[tuple[int, int]]:
    """Align the lines at ``shared_positions`` and yield each common block's range in the target.

    An alignment assigns a repeated line to only one block, so each block is extended by up to
    ``margin`` matching lines on either side.
    """

    def count_matching_neighbours(
        source_positions: list[int], index: int, step: int
    ) -> int:
        for count in range(margin):
            target_pos, source_pos = (
                positions[index] + (count + 1) * step
                for positions in (shared_positions, source_positions)
            )
            in_bounds = 0 <= target_pos < len(target_hashes) and 0 <= source_pos < len(
                source_hashes
            )
            if not in_bounds or target_hashes[target_pos] != source_hashes[source_pos]:
                return count
        return margin

    for source_positions in _iter_alignments(
        [target_hashes[pos] for pos in shared_positions], source_hashes
    ):
        # Within a block, both documents advance one line per step, so the offsets are constant.
        offsets = [
            (target_pos - i, source_pos - i)
            for i, (target_pos, source_pos) in enumerate(
                zip(shared_positions, source_positions)
            )
        ]
        for first, last in _iter_runs(offsets):
            start = shared_positions[first] - count_matching_neighbours(
                source_positions, first, -1
            )
            yield start, shared_positions[last] + 1 + count_matching_neighbours(
                source_positions, last, 1
            )


def _iter_alignments(
    target_hashes: list[int], source_hashes: list[int | None]
) -> Iterator[list[int]]:
    """Yield the target lines' source positions, plus a backward alignment if any lines repeat.

    A run longer than its counterpart in the source is aligned in segments, the last of which may
    be too short to remove. Aligning backward places those lines in a full-length segment.
    """
    yield align_with_moves(target_hashes, source_hashes)
    if len(set(target_hashes)) < len(target_hashes):
        backward = align_with_moves(target_hashes[::-1], source_hashes[::-1])
        yield [len(source_hashes) - 1 - pos for pos in reversed(backward)]


def _stitch(pages: Iterable[dict]) -> list[int | None]:
    """Concatenate the pages' hashes, inserting None at each gap in the page numbers."""
    hashes: list[int | None] = []
    expected_page = 0
    for page in pages:
        if page["page"] != expected_page:
            hashes.append(None)
        hashes.extend(page["hashes"])
        expected_page = page["page"] + 1
    return hashes


def _iter_runs(values: list) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each run of equal values."""
    first = 0
    for _, run in groupby(values):
        length = sum(1 for _ in run)
        yield first, first + length - 1
        first += length


def _apply_deletions(docs: DataFrame, deletions: DataFrame) -> DataFrame:
    temp_col = unused_column_name(docs)
    deletion = col(temp_col)
    lines = split("text", "\n")
    retained_lines = F.filter(
        lines, lambda _, line_no: ~get(deletion.is_removed, line_no)
    )
    removed_flags = F.filter(deletion.is_removed, lambda is_removed: is_removed)
    columns = {
        "text": when(deletion.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_lines_removed": coalesce(array_size(removed_flags), lit(0)).cast("long"),
        "removed_blocks": coalesce(deletion.blocks, array().cast(_BLOCKS_SCHEMA)),
    }
    joined = join_lookup(
        docs, struct(*_document_key_columns()), deletions.toDF("key", temp_col)
    )
    return joined.withColumns(columns).drop(temp_col)
