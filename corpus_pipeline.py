"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last returns a subset of its input rows and preserves all columns, regardless of name.

Those four stages also drop rows with a null ``doc_id`` and deduplicate on ``doc_id``. Every stage
returns an empty DataFrame for empty input.

Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER``.
"""

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidewatch.llm.corpus import deduplicate_by_doc_id, read
from sidewatch.llm.decontamination import find_benchmark_matches
from sidewatch.llm.jaccard_join import jaccard_join
from sidewatch.llm.mixing import mix_sources
from sidewatch.llm.quality_rules import apply_quality_rules
from sidewatch.llm.queries import TRAINING_MIX, export_and_verify
from sidewatch.session import session_builder
from sidewatch.storage.scratch import Scratch, broadcast_if_small, stored

# Upsampling would reintroduce duplicates, so this mix downsamples to 80% of the corpus instead.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, max_epochs=1, corpus_share=0.8)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_docs(docs, apply_quality_rules(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact or near duplicates, and all documents with no words."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_docs(
        docs, jaccard_join(docs, count_links=False).filter("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Documents with no words are kept."""
    docs = deduplicate_by_doc_id(docs)
    matches = find_benchmark_matches(docs, read(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, matches.filter("is_leak"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents to fill each source's budget. Documents with no words are dropped."""
    docs = deduplicate_by_doc_id(docs)
    unsampled_ids = docs.select("doc_id").join(
        mix_sources(docs, SINGLE_EPOCH_MIX), "doc_id", "anti"
    )
    return _exclude_docs(docs, unsampled_ids)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row as token ids, then read the shards back and return each row's location and checksum.

    Null or empty text is encoded as just the end-of-text token. Unless a new ``folder`` is given,
    shards are written to the shared scratch directory and kept until the application ends.
    """
    return export_and_verify(docs, folder)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "pipeline") as scratch:
        for stage_index, (_, stage) in enumerate(filter_stages):
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.drop(previous_docs)
        return stored(last_stage(spark, docs, sf_dir, token_folder), last_name)


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. The text is not shuffled if the excluded ids are small enough to broadcast."""
    ids = broadcast_if_small(excluded_docs.select(F.col("doc_id").alias("unwanted_id")))
    return docs.join(ids, docs["doc_id"] == ids["unwanted_id"], "anti")


if __name__ == "__main__":
    written = run(session_builder("corpus-pipeline").getOrCreate(), *sys.argv[1:])
    written.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
