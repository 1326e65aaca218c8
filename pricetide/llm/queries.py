"""Queries that run each operator on a full table, read from `<folder>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.encoding import TokenizerFile
from pricetide.llm.jaccard_join import jaccard_join
from pricetide.llm.licenses import scan_licenses
from pricetide.llm.mixing import Mix, mix_sources
from pricetide.llm.packing import pack_documents
from pricetide.llm.quality import evaluate_quality
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.top_k import exact_top_k, quantise
from pricetide.llm.toxicity import score_toxicity, train_toxicity
from pricetide.llm.url_filter import ALLOW, BLOCK, filter_urls, build_rule_table

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2

# Brute-force DuckDB SQL equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scores as (
    select q.vec_id as query_id, v.vec_id, list_dot_product(q.vector, v.vector)::bigint as score
    from vectors q join vectors v on q.vec_id % 100 = 0 and q.vec_id != v.vec_id
)
select
    query_id,
    (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id,
    score
from scores
qualify rank <= 10
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_join(
        read_table(spark, folder, "documents"), threshold=0.9, shingle_words=3
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the standard license notices in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL."""
    return filter_urls(
        read_table(spark, folder, "pages"), build_rule_table(spark, URL_RULES)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document quality signals and flag outliers within each language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_table(spark, folder, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model without the 20% `held_out` split, then score all documents."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").where(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "toxic_sentences",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    usage = build_standard_mix(read_table(spark, folder, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(
    spark: SparkSession, folder: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag the documents that exceed the limit."""
    tokenizer = TokenizerFile.open(spark, COUNTING_TOKENIZER)
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer, cache_dir)
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 matches among all embeddings, using every 100th vector as a query."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 1024).alias("vector"))
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token ids."""
    return build_standard_packing(read_table(spark, folder, "documents")).drop("ids")


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus size, cycling weights 5, 2 and 1, with at most two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), budget=1.5, most_epochs=2)


def build_standard_packing(docs: DataFrame) -> DataFrame:
    """Pack into 4096-token sequences and return the pieces with their `ids` and its checksum."""
    pieces = pack_documents(
        docs, TokenizerFile.open(docs.sparkSession, PACKING_TOKENIZER), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
