"""Predefined corpus queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidewatch.llm.corpus import read
from sidewatch.llm.decontamination import flag_contamination
from sidewatch.llm.expressions import lookup_or_default
from sidewatch.llm.jaccard_join import jaccard_join
from sidewatch.llm.licenses import scan_licenses
from sidewatch.llm.mixing import MixConfig, mix_sources
from sidewatch.llm.pii import ENTITY_FORMATS, detect_pii
from sidewatch.llm.quality_classifier import score_quality
from sidewatch.llm.quality_rules import apply_quality_rules
from sidewatch.llm.substring_dedup import remove_repeated_passages
from sidewatch.llm.token_shards import read_token_documents, write_token_shards
from sidewatch.llm.url_filter import ALLOW, BLOCK, filter_urls
from sidewatch.storage.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# URL allow/block rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_DOMAINS = {
    "web": range(10),
    "news": range(10, 15),
    "reference": range(15, 18),
    "books": range(18, 20),
}

# The token budget equals the corpus size. Curated domains and low-resource languages repeat for up to two epochs.
TRAINING_MIX = MixConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _DOMAINS.items()
        for source_id in source_ids
    },
    weights={
        "domain": {"web": 8, "news": 4, "reference": 5, "books": 3},
        "lang": {"en": 10, "de": 4, "fr": 3, "es": 3},
    },
    max_epochs=2,
)

MIN_QUALITY_SCORE = 0.7


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a licence by name, plus any licences matched by their text."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        _format_labels(F.col("names.label")).alias("base_labels"),
        _format_labels(F.concat("names.label", "spans.label")).alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching URL rule."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, 1, 1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    verdicts = filter_urls(read(spark, data_dir, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_rule"
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and return a per-document summary of the output."""
    return export_and_verify(read(spark, data_dir, "documents"))


def export_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum.

    Args:
        docs: ``doc_id`` and ``text``.
        output_dir: The shard directory. Defaults to a scratch directory kept until the application exits.
        tokenizer_dir: The directory containing ``TOKENIZER_FILE``. Defaults to ``$TOKENIZER_DIR``.
    """
    output_dir = output_dir or create_scratch_folder(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(docs, output_dir, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    exported_docs = read_token_documents(docs.sparkSession, output_dir)
    return exported_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the weakly supervised filter, with its main text statistics."""
    return apply_quality_rules(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and remaining text hash."""
    deduped_docs = remove_repeated_passages(read(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s++|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_docs.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix."""
    return mix_sources(read(spark, data_dir, "documents"), TRAINING_MIX)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near duplicates and its number of direct matches."""
    return jaccard_join(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with altered values, and identify the item."""
    return flag_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a quarter of the labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    train_labels = read(spark, data_dir, "labels").filter(~is_held_out)
    scores = score_quality(read(spark, data_dir, "documents"), train_labels)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of those matched by format."""
    docs = read(spark, data_dir, "documents")
    kinds = [entity_format.kind for entity_format in ENTITY_FORMATS]
    sort_key = lookup_or_default(
        {kind: index for index, kind in enumerate(kinds)}, F.col("kind"), len(kinds)
    )
    span = F.struct(sort_key, "kind", "start", "end", "by_format")
    spans_by_doc = (
        detect_pii(docs).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    )
    spans = F.sort_array(F.coalesce("spans", F.array()))
    format_matches = F.filter(spans, lambda span: span["by_format"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(format_matches, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return (
        docs.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
            F.sha2(_format_spans(format_matches), 256).alias("base_sha256"),
            _format_spans(spans).alias("spans"),
        )
    )


def _format_spans(spans: Column) -> Column:
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(span_strings, ",")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
