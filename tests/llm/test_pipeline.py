"""Tests that each pipeline stage drops the bad documents it targets and passes the rest downstream."""

from collections import Counter

import pytest

import corpus_pipeline
from sidewatch.llm.token_shards import TokenSequences
from tests.builders import create_df, collect_as_dict
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    junk,
    make_rows_with_edge_cases,
    prose,
)

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_TEXT = prose("item", 40)

CLEAN_TEXTS = [prose(seed, 200) for seed in range(60)]
BAD_TEXTS_BY_STAGE = {
    "quality_rules": [junk(seed) for seed in range(8)],
    "jaccard_join": [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1].replace("ka", "Ka"),
        f"{CLEAN_TEXTS[2]} and a new ending.",
    ],
    "decontamination": [f"{prose('before')} {BENCHMARK_TEXT} {prose('after')}"],
}
TEXTS = [
    *CLEAN_TEXTS,
    *(text for bad_texts in BAD_TEXTS_BY_STAGE.values() for text in bad_texts),
]
ROWS = [
    (*row, "en", f"src{i % 3}")
    for i, row in enumerate(make_rows_with_edge_cases(TEXTS))
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", BAD_TEXTS_BY_STAGE)
def test_filter_stage_removes_only_targeted_documents(spark, data_dir, name):
    docs = documents(spark, ROWS)
    result = STAGES[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    text_by_id = collect_as_dict(result, "doc_id", "text")
    assert [
        text for doc_id, text in enumerate(TEXTS) if text_by_id.get(doc_id) != text
    ] == BAD_TEXTS_BY_STAGE[name]
    assert None not in text_by_id and 2**62 in text_by_id


def test_source_mix_fills_budget_with_whole_documents(spark, data_dir):
    docs = documents(spark, ROWS)
    result = STAGES["source_mix"](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in deduplicate_by_id(row[:2] for row in ROWS).items()
    }
    sampled_sizes = [
        len(text.encode().split())
        for text in collect_as_dict(result, "doc_id", "text").values()
    ]
    assert min(sampled_sizes) > 0 and sum(
        sampled_sizes
    ) >= corpus_pipeline.SINGLE_EPOCH_MIX.corpus_share * sum(sizes.values())


def test_token_shards_stage_writes_every_input_row(spark, data_dir):
    written_rows = STAGES["token_shards"](
        spark, documents(spark, ROWS), data_dir
    ).collect()
    assert Counter(row.doc_id for row in written_rows) == Counter(
        row[0] for row in ROWS
    )
    assert min(row.n_tokens for row in written_rows) == 1


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, data_dir, name):
    assert STAGES[name](spark, documents(spark, []), data_dir).isEmpty()


def test_end_to_end_run_writes_tokens_for_clean_documents_only(
    spark, data_dir, tmp_path
):
    token_counts = collect_as_dict(
        corpus_pipeline.run(spark, data_dir, str(tmp_path)), "doc_id", "n_tokens"
    )
    assert len(token_counts) > len(CLEAN_TEXTS) / 2 and not set(token_counts) & set(
        range(len(CLEAN_TEXTS), len(TEXTS))
    )
    masks = [sequence["attention_mask"] for sequence in TokenSequences(str(tmp_path))]
    assert sum(mask.true_count for mask in masks) == sum(token_counts.values())
