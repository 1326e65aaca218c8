"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All
stages except the last return the `documents` schema. Rows with a null id are dropped because they
cannot be tracked across stages. Rows are deduplicated by id until mixing intentionally upsamples.

Texts are read in full regardless of length. Null or empty text fails the quality rules; if passed
directly to a later stage, it is treated as non-toxic, is never a duplicate, is never sampled, and
is packed as an end token. A null language or source forms its own group. Extra columns pass
through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.frames import join_with_auto_broadcast, deduplicate_by_id
from pricetide.llm.jaccard_join import jaccard_join
from pricetide.llm.mixing import truncate_to_words
from pricetide.llm.quality import evaluate_quality
from pricetide.llm.queries import read_table, build_standard_mix, build_standard_packing
from pricetide.llm.toxicity import score_toxicity, train_toxicity
from pricetide.stores.folder import checkpoint_result, scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(docs, evaluate_quality(docs).where("not kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(
        docs,
        score_toxicity(docs, train_toxicity(*training_tables)).where("predicted = 1"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    docs = deduplicate_by_id(docs)
    components = jaccard_join(docs, threshold=0.8, shingle_words=5)
    return _exclude_rejected(docs, components.where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the data mix, ordered by schedule position.

    The document that brings a source to its target is truncated at that point.
    """
    docs = deduplicate_by_id(docs)
    samples = checkpoint_result(build_standard_mix(docs).draws())
    sampled_docs = join_with_auto_broadcast(
        docs.select("doc_id", F.struct(*docs.columns).alias("doc")), samples, ["doc_id"]
    )
    truncated_text = truncate_to_words(F.col("doc.text"), F.col("taken"))
    truncated_doc = F.col("doc").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_doc = truncated_doc.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    doc = F.when(F.col("is_cut"), truncated_doc).otherwise(F.col("doc"))
    return (
        sampled_docs.select("position", doc.alias("doc"))
        .orderBy("position")
        .select("doc.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the segments with their ids."""
    return build_standard_packing(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing intermediate results to Parquet."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir), name)
        # Packing writes its own tables, so its result outlives the scratch folder.
        return final_stage(spark, docs, sf_dir)


def _exclude_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    accepted_docs = join_with_auto_broadcast(
        docs, checkpoint_result(rejected_docs.select("doc_id")), ["doc_id"], "left_anti"
    )
    return accepted_docs.select(*docs.columns)
