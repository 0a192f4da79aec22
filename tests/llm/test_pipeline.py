"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from casemirror.llm.bpe import BytePairCodec
from casemirror.llm.defaults import RANKS
from casemirror.llm.vocabulary import resolve_tokenizer_file
from casemirror.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_documents,
)
from tests.support import to_multiset

BOILERPLATE_LINE = generate_text("banner", 12)
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 200), "aa", "large" if n < 34 else "small") for n in range(40)
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    with_boilerplate = [
        (n, f"{BOILERPLATE_LINE}\n{text}" if n < 6 else text, lang, source)
        for n, text, lang, source in CLEAN_DOCUMENTS
    ]
    non_alphabetic = [(50, None, "aa"), (51, "", "aa"), (52, "1 2 3")]
    duplicates = [
        (60, CLEAN_DOCUMENTS[0][1], None, "large"),
        (61, f"{CLEAN_DOCUMENTS[9][1]} more", "aa", "large"),
        CLEAN_DOCUMENTS[20],
    ]
    df = documents(spark, tmp_path, with_boilerplate + non_alphabetic + duplicates)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, df, str(tmp_path))))
        df = results[-1].withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(0)))
    assert all(
        result_df.columns == corpus_pipeline.COLUMNS for result_df in results[:-1]
    )
    language_rows, line_dedup_rows, text_dedup_rows, mixed_rows = (
        result_df.collect() for result_df in results[:-1]
    )

    assert sorted(row.doc_id for row in language_rows) == sorted(
        [*range(40), 20, 60, 61]
    )
    assert [row.doc_id for row in line_dedup_rows if BOILERPLATE_LINE in row.text] == [
        5
    ]
    assert len(line_dedup_rows) == 43 and all(
        row.n_chars == len(row.text) for row in line_dedup_rows
    )
    assert sorted(row.doc_id for row in text_dedup_rows) == list(range(40))
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert [copy_counts[n] for n in range(34, 40)] == [3] * 6
    assert Counter(copy_counts[n] for n in range(34)) == {1: 22, 0: 12}
    decoded_df = results[-1].select(
        "doc_id",
        BytePairCodec(resolve_tokenizer_file(RANKS)).decode("token_ids").cast("string"),
    )
    assert to_multiset(decoded_df) == to_multiset(
        [(row.doc_id, row.text) for row in mixed_rows]
    )
    assert results[-1].filter("NOT round_trips").isEmpty()


def test_each_stage_handles_nulls_duplicates_and_long_text(spark, tmp_path):
    records = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (None,),
        (None, "no id", "odd"),
        *[(20, generate_text(1, 60_000), "aa")] * 2,
    ]
    df = documents(spark, tmp_path, records)
    counts = [
        stage(spark, df, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [7, 12, 10, 12, 12]


def test_full_pipeline_deduplicates_and_encodes_documents(spark, tmp_path):
    records = [(n, text, lang, "only") for n, text, lang, _ in CLEAN_DOCUMENTS]
    records_to_drop = [
        (50, None, "aa", "only"),
        (51, f"{CLEAN_DOCUMENTS[3][1]} more", None, "only"),
        records[7],
    ]
    result_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, records + records_to_drop)
    )
    decoded_df = result_df.select(
        "doc_id",
        BytePairCodec(resolve_tokenizer_file(RANKS)).decode("token_ids").cast("string"),
    )
    assert to_multiset(decoded_df) == to_multiset([record[:2] for record in records])


def test_empty_table_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
