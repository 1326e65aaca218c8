"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

Documents with identical shingle sets form an equivalence class, represented by its lowest id.
Classes that share a signature are candidates. Candidate pairs are never materialized: candidates are
assigned to bounded-size blocks, and a task compares two blocks as a matrix and emits one row per class.
"""

import sys
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm.arrays import find_run_starts, slice_text_batches
from pricetide.llm.frames import (
    join_with_auto_broadcast,
    deduplicate_by_id,
    repartition_if_small,
    select_texts,
)
from pricetide.llm.partenum import PartEnum
from pricetide.llm.shingle_sets import shingle_sets
from pricetide.operators.graphs import connected_components
from pricetide.operators.joins import lookup
from pricetide.session import pickle_modules_by_value
from pricetide.stores.folder import Folder, checkpoint_result, scratch_folder

pickle_modules_by_value(sys.modules[__name__])

SETS_PER_BLOCK = 1000

# A set with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_PLACE = 1000

_SLICE_BYTES = 4 << 20
_MATRIX_COLUMNS = 2048
_MAX_THRESHOLD_DENOMINATOR = 1_000_000

# Each row holds either one of a document's signatures or the `summary` of its shingle set.
_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "signature": pa.int64(),
        "band": pa.int32(),
        "spare": pa.int32(),
        "needs_count": pa.bool_(),
        "summary": pa.struct({"n_shingles": pa.int64(), "digest": pa.binary()}),
    }
)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    forms a single shingle; a null text or one with no words has no links. Shingles are compared
    by 64-bit hash. Rows with a null id are dropped, and duplicate ids keep the greatest text.
    Thresholds below about 0.7 are still exact but generate many candidates. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.

    Returns:
        One row per document with `doc_id`, `n_shingles`, `component_id` (the lowest id in its
        connected component), `class_id` (the lowest id with the same shingle set) and `n_links`
        (the number of documents it links to).
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    min_similarity = Fraction(threshold).limit_denominator(_MAX_THRESHOLD_DENOMINATOR)
    texts = repartition_if_small(
        deduplicate_by_id(select_texts(docs, id_col, text_col))
    )
    with scratch_folder(docs.sparkSession) as scratch:
        signature_rows = scratch.save(
            _compute_summaries_and_signatures(
                texts, PartEnum(min_similarity), shingle_words
            ),
            "signed",
        )
        summaries = signature_rows.where("summary is not null").select(
            "doc_id", "summary.*"
        )
        summaries = scratch.save(summaries, "sets")
        classes = scratch.save(_group_identical_sets(summaries), "classes")
        shared_signatures = signature_rows.where("signature is not null").drop(
            "summary"
        )
        shared_signatures = join_with_auto_broadcast(
            shared_signatures, classes.select("doc_id"), ["doc_id"], "left_semi"
        )
        postings = scratch.save(
            _prune_frequent_signatures(scratch.save(shared_signatures, "shared")),
            "postings",
        )
        blocks = scratch.save(
            _assign_blocks(postings, classes, sets_per_block), "blocks"
        )
        candidates = scratch.save(_with_partner_blocks(blocks, postings), "candidates")
        block_links = _compare_blocks(
            join_with_auto_broadcast(texts, candidates, ["doc_id"]),
            min_similarity,
            shingle_words,
        )
        components = _merge_components(scratch.save(block_links, "links"), scratch)
        class_results = classes.join(components, "doc_id", "left").selectExpr(
            "digest",
            "doc_id as class_id",
            "component_id",
            "copies - 1 + ifnull(links, 0) as links",
        )
        return checkpoint_result(
            lookup(
                summaries, class_results, ["digest"], "left", spread_by=["doc_id"]
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, class_id, doc_id) as component_id",
                "coalesce(class_id, doc_id) as class_id",
                "ifnull(links, 0) as n_links",
            )
        )


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    return (
        summaries.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )


def _compute_summaries_and_signatures(
    texts: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Compute each set's `summary` and the signatures documents share, in one pass and one shuffle.

    Two occurrences within a batch slice prove that a signature is shared, so the rest are salted.
    This limits skew: even the hottest signature sends only two rows per slice to the task counting it.
    """
    compute_signatures = partial(_compute_signatures, scheme=scheme, width=width)
    return (
        texts.mapInArrow(compute_signatures, from_arrow_schema(_SIGNATURE_SCHEMA))
        .withColumn("salt", F.expr("if(needs_count, null, doc_id)"))
        .withColumn(
            "holders", F.count("*").over(Window.partitionBy("signature", "salt"))
        )
        .where("holders > 1 or salt is not null")
        .select("signature", "doc_id", "band", "spare", "summary")
    )


def _prune_frequent_signatures(shared_signatures: DataFrame) -> DataFrame:
    """Drop each set's `spare` most frequent signatures per band, which come from boilerplate."""
    counts = shared_signatures.groupBy("signature").count()
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("count"), "signature"
    )
    return (
        lookup(
            shared_signatures,
            counts.where("count > 1"),
            ["signature"],
            spread_by=["doc_id"],
        )
        .withColumn("rank", F.row_number().over(frequency_window))
        .where("rank > spare")
        .select("signature", "doc_id")
    )


def _assign_blocks(
    postings: DataFrame, classes: DataFrame, sets_per_block: int
) -> DataFrame:
    """Assign each candidate a `block`, keyed by the lowest id across its signature buckets.

    Oversized groups are hash-partitioned into several blocks. Any assignment would give the same
    links; this one co-locates most candidates that share a signature, so few texts are replicated.
    """
    buckets = postings.groupBy("signature").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("holders")
    )
    candidates = (
        lookup(
            postings, buckets.where("holders > 1"), ["signature"], spread_by=["doc_id"]
        )
        .groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
        .join(classes, "doc_id")
    )
    total_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE))
    block_counts = candidates.groupBy("leader").agg(
        F.ceil(total_slots / sets_per_block).alias("shares")
    )
    block_id = F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), F.col("shares")))
    return lookup(candidates, block_counts, ["leader"], spread_by=["doc_id"]).select(
        "doc_id", "copies", block_id.alias("block")
    )


def _with_partner_blocks(blocks: DataFrame, postings: DataFrame) -> DataFrame:
    """Explode each candidate into one row per `partner`, a block containing any of its signatures."""
    block_postings = postings.join(blocks, "doc_id")
    signature_blocks = block_postings.groupBy("signature").agg(
        F.sort_array(F.collect_set("block")).alias("reach")
    )
    return (
        lookup(block_postings, signature_blocks, ["signature"], spread_by=["doc_id"])
        .groupBy(*blocks.columns)
        .agg(F.array_distinct(F.flatten(F.collect_set("reach"))).alias("partners"))
        .select(*blocks.columns, F.explode("partners").alias("partner"))
    )


def _compare_blocks(
    candidates: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Compare candidates by block pair, so each candidate pair is evaluated in exactly one task."""

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _link_block_pair(block_pair, threshold, width)

    return (
        candidates.withColumn("low", F.least("block", "partner"))
        .withColumn("high", F.greatest("block", "partner"))
        .groupBy("low", "high")
        .applyInArrow(compare_block_pair, "doc_id long, root long, links long")
    )


def _merge_components(block_links: DataFrame, scratch: Folder) -> DataFrame:
    """Merge per-task components and return `links` and `component_id` for each linked class."""
    linked_classes = block_links.groupBy("doc_id").agg(
        F.min("root").alias("node"), F.sum("links").alias("links")
    )
    edges = (
        block_links.join(linked_classes, "doc_id")
        .where("root != node")
        .select("root", "node")
        .distinct()
    )
    components = connected_components(edges.toDF("a", "b"), scratch)
    min_ids = components.groupBy("component").agg(F.min("node").alias("lowest"))
    components = lookup(components, min_ids, ["component"], spread_by=["node"])
    return lookup(
        linked_classes, components, ["node"], "left", spread_by=["doc_id"]
    ).selectExpr("doc_id", "links", "coalesce(lowest, node) as component_id")


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        batch = batch.sort_by([("doc_id", "descending")])
        sets = shingle_sets(batch["text"], width)
        digests = list(map(xxhash.xxh3_128_digest, sets))
        yield _build_signature_batch(
            doc_id=batch["doc_id"], summary=list(zip(map(len, sets), digests))
        )
        representatives = dict(zip(digests, zip(batch["doc_id"].to_pylist(), sets)))
        band_rows = [
            (doc_id, *band_entry)
            for doc_id, shingles in representatives.values()
            if len(shingles)
            for band_entry in scheme.signatures(shingles)
        ]
        if not band_rows:
            continue
        doc_ids, bands, signatures, spare_counts = zip(*band_rows)
        counts = list(map(len, signatures))
        signatures = np.concatenate(signatures)
        order = np.argsort(signatures)
        needs_count = np.ones(len(order), bool)
        needs_count[order[2:]] = signatures[order[2:]] != signatures[order[:-2]]
        yield _build_signature_batch(
            doc_id=np.repeat(doc_ids, counts),
            signature=signatures.view(np.int64),
            band=np.repeat(np.int32(bands), counts),
            spare=np.repeat(np.int32(spare_counts), counts),
            needs_count=needs_count,
        )


def _build_signature_batch(**columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["doc_id"]), field.type)
        for field in _SIGNATURE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_SIGNATURE_SCHEMA)


def _link_block_pair(candidates: pa.Table, threshold: Fraction, width: int) -> pa.Table:
    """Return the link count and lowest reachable id for each set linked between the two blocks."""
    candidates = candidates.sort_by("doc_id")
    doc_ids, copies, block_ids = (
        candidates[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block_ids == candidates[side].to_numpy())
        for side in ("low", "high")
    )
    sets = shingle_sets(candidates["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    intersection = _intersection_sizes(sets, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[np.ix_(left, right)] = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ copies
    return pa.table(
        {
            "doc_id": doc_ids,
            "root": doc_ids[_find_component_roots(adjacency)],
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes as a product of 0/1 matrices. Only shared elements need a column."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    frequencies = np.diff(find_run_starts(elements[order]), append=len(order))
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    set_indices = set_indices[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    col_indices = np.repeat(np.arange(len(frequencies)), frequencies)
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(frequencies), _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(col_indices, [start, start + _MATRIX_COLUMNS]))
        matrix = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, len(frequencies) - start)), np.float32
        )
        matrix[set_indices[chunk], col_indices[chunk] - start] = 1
        intersection += (matrix[left] @ matrix[right].T).astype(np.int64)
    return intersection


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each node's connected component, given an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
