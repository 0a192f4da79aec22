"""Test line deduplication against reference SQL and hand-computed results."""

import random
from collections import defaultdict

import duckdb
import pytest

from casemirror.llm.line_dedup import drop_repeated_lines
from casemirror.llm.queries import repeated_lines
from casemirror.registry import read_expected_sql
from tests.llm.support import EDGE_CASE_TEXTS, documents, write_documents
from tests.support import to_multiset, settings

REPEATED_LINE = "é" + "a" * 39
SHORT_LINE = "👍" * 39
RARE_LINE = "b" * 40

RECORDS = [
    (1, f"first\n{REPEATED_LINE}\n{SHORT_LINE}\n{REPEATED_LINE}\n"),
    (2, f" \x0bé{'A' * 39}\r\n{SHORT_LINE}\n{RARE_LINE}\n{RARE_LINE}"),
    (3, f"{SHORT_LINE}\n{REPEATED_LINE}\n{RARE_LINE}"),
    (4, f"{REPEATED_LINE}\n{SHORT_LINE}\n{RARE_LINE}"),
    (5, REPEATED_LINE),
    (6, f"{REPEATED_LINE}\n{SHORT_LINE}\n{REPEATED_LINE}\n{RARE_LINE}"),
    (7, f"É{'a' * 39}\n {REPEATED_LINE}"),
]


def assert_matches_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    result_df = repeated_lines(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert to_multiset(result_df) == to_multiset(
        connection.sql(read_expected_sql(repeated_lines)).fetchall()
    )


def test_sample_table_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


def test_edge_cases_long_text_and_empty_table_match_sql(spark, tmp_path):
    long_record = (0, f"{REPEATED_LINE}\nkept\n" * 50_000)
    assert_matches_sql(
        spark,
        write_documents(
            tmp_path, [*RECORDS, long_record, *enumerate(EDGE_CASE_TEXTS, start=10)]
        ),
    )
    assert_matches_sql(spark, write_documents(tmp_path, []))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_long_line_in_at_least_five_documents_is_kept_only_for_max_doc_id(
    spark, tmp_path, broadcast_limit
):
    edge_cases = [
        RECORDS[2],
        (5, f"other\n{REPEATED_LINE}"),
        (None, f"{REPEATED_LINE}\n{RARE_LINE}"),
        (8, None),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduplicated_df = drop_repeated_lines(
            documents(spark, tmp_path, RECORDS + edge_cases)
        )
        actual = to_multiset(
            deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped", "dropped")
        )
    expected = [
        (1, f"first\n{SHORT_LINE}\n", 5, 2),
        (2, f"{SHORT_LINE}\n{RARE_LINE}\n{RARE_LINE}", 4, 1),
        *[(doc_id, f"{SHORT_LINE}\n{RARE_LINE}", 3, 1) for doc_id in (3, 3, 4)],
        (5, "", 1, 1),
        (5, "other", 2, 1),
        (*RECORDS[5], 4, 0),
        (*RECORDS[6], 2, 0),
        (None, RARE_LINE, 2, 1),
        (8, None, 1, 0),
    ]
    assert actual == to_multiset([(*row, "extra") for row in expected])


def test_random_documents_match_reference_implementation(spark, tmp_path):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    rng = random.Random(1)
    doc_ids_by_line = defaultdict(set)
    lines = [
        f"{pad}{first_char}{'a' * n}{pad}"
        for pad in ("", "\t", "\xa0")
        for first_char in "bBéÉ"
        for n in range(37, 60)
    ]
    texts = [
        "\n".join(rng.choices([*lines, ""], k=rng.randint(1, 9))) for _ in range(150)
    ]
    for doc_id, text in enumerate(texts):
        for key in map(normalize_line, text.split("\n")):
            doc_ids_by_line[key].add(doc_id)
    max_id_by_line = {
        key: max(doc_ids)
        for key, doc_ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(doc_ids) >= 5
    }
    expected_lines = [
        [
            line
            for line in text.split("\n")
            if max_id_by_line.get(normalize_line(line), n) == n
        ]
        for n, text in enumerate(texts)
    ]
    result_df = drop_repeated_lines(
        documents(spark, tmp_path, enumerate(texts))
    ).select("doc_id", "text")
    assert (
        to_multiset(result_df) == to_multiset(enumerate(map("\n".join, expected_lines)))
        and 20 < len(max_id_by_line) < len(doc_ids_by_line) - 20
    )
