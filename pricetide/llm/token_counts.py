"""Token counting with a digest-keyed cache, so each distinct text is encoded only once."""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import slice_text_batches
from pricetide.llm.encoding import SLICE_BYTES, TokenizerFile
from pricetide.llm.frames import join_with_auto_broadcast, select_texts
from pricetide.operators.joins import lookup
from pricetide.session import pickle_modules_by_value
from pricetide.stores.folder import Folder, checkpoint_result, scratch_folder
from pricetide.stores.tables import Journal

pickle_modules_by_value(sys.modules[__name__])

CACHE_COLUMNS = {"tokenizer": "string", "digest": "binary", "n_tokens": "bigint"}


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens in each text, encoding only distinct texts that are not already cached.

    The cache is keyed by tokenizer version and SHA-256 of the normalised text. New counts are
    appended in one commit, so a failed job leaves the cache unchanged. Null text is treated as
    empty. Each input row produces one output row, even with a null or duplicate id.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Args:
        cache_dir: Shared directory that persists the cache across runs. If omitted, the cache is
            temporary and only avoids re-encoding duplicate texts within this call.
        normalise: Optional transformation applied to the texts before hashing and encoding.

    Returns:
        `doc_id`, `n_bytes` and `n_tokens` of the normalised text, and a `was_cached` flag.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, id_col, text_col)
    if normalise:
        texts = texts.withColumn(
            "text", F.coalesce(normalise(F.col("text")), F.lit(""))
        )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    with scratch_folder(spark) as scratch:
        cache = Journal(
            Folder(spark, str(cache_dir)) if cache_dir else scratch, CACHE_COLUMNS
        )

        def read_cached_counts() -> DataFrame:
            entries = cache.read().where(F.col("tokenizer") == tokenizer.version)
            return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

        doc_digests = texts.selectExpr(
            "doc_id", "digest", "bigint(octet_length(text)) as n_bytes"
        )
        doc_digests = scratch.save(doc_digests, "keys")
        cache_misses = (
            doc_digests.select("digest")
            .distinct()
            .join(read_cached_counts(), "digest", "left_anti")
        )
        cache_misses = scratch.save(cache_misses, "misses")
        distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
        new_counts = join_with_auto_broadcast(
            distinct_texts, cache_misses, ["digest"], "left_semi"
        ).mapInArrow(
            partial(_count_batch_tokens, tokenizer=tokenizer),
            "digest binary, n_tokens long",
        )
        cache.append(new_counts.withColumn("tokenizer", F.lit(tokenizer.version)))
        counts = read_cached_counts().join(
            cache_misses.withColumn("missed", F.lit(True)), "digest", "left"
        )
        return checkpoint_result(
            lookup(doc_digests, counts, ["digest"], spread_by=["doc_id"]).selectExpr(
                "doc_id", "n_bytes", "n_tokens", "missed is null as was_cached"
            )
        )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        token_ids = tokenizer.encoder.get().encode(batch["text"])
        yield pa.record_batch(
            {"digest": batch["digest"], "n_tokens": token_ids.value_lengths()}
        )
