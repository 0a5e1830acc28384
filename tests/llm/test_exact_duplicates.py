from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from gatelag.llm.exact_duplicates import (
    MAX_CHUNK_LENGTH,
    build_chunk_manifests,
    content_defined_chunks,
    find_exact_duplicates,
)
from tests.llm.support import (
    make_df,
    generate_random_words,
    get_physical_plan,
    count_rows_by,
    with_conflicting_columns,
)

SENTENCES = ".".join(generate_random_words(3000, "sentences"))


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [SENTENCES, f"new{SENTENCES}", "😀" * 30_000, "." * 9000, " \x85."]
    chunked = (
        make_df(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(content_defined_chunks(F.col("text")))
    )
    chunks = [row[0] for row in chunked.collect()]
    assert list(map("".join, chunks)) == texts
    assert (
        max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks)
        <= MAX_CHUNK_LENGTH
    )
    assert len(chunks[0]) > 100 and len(set(chunks[0]) - set(chunks[1])) <= 2


def test_chunk_hash_collisions_do_not_cause_false_duplicates(spark):
    texts = [
        SENTENCES,
        SENTENCES.replace(".", ". "),
        SENTENCES[:-1] + "?",
        "a",
        "b",
        "=a",
        "0",
    ]
    result = find_exact_duplicates(
        make_df(spark, enumerate(texts)), chunk_hash=lambda chunk: F.length(chunk) % 2
    )
    assert dict(count_rows_by(result, "doc_id", "keep_id").keys()) == {
        0: 1,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
    }


def test_reordered_or_repeated_chunks_are_not_duplicates(spark):
    first, second, *_ = (
        make_df(spark, [(0, SENTENCES)])
        .select(content_defined_chunks(F.col("text")))
        .first()[0]
    )
    docs = make_df(
        spark, enumerate([first + second, second + first, first + second + second])
    )
    assert count_rows_by(find_exact_duplicates(docs), "group_size", "kept") == {
        (1, True): 3
    }


def test_edge_case_rows(spark):
    long_text = SENTENCES * 50
    rows = [
        (1, None),
        (2, ""),
        (3, " \x0b"),
        (5, "a b"),
        (4, "ab\n"),
        (4, "ab\n"),
        (None, "a\tb"),
        (6, "a\xa0b"),
    ]
    result = find_exact_duplicates(
        with_conflicting_columns(
            make_df(
                spark,
                [*rows, (7, long_text), (8, f"{long_text} "), (9, f"{long_text}x")],
            )
        )
    )
    assert count_rows_by(result, "doc_id", "keep_id", "group_size", "kept") == Counter(
        [
            (1, 3, 3, False),
            (2, 3, 3, False),
            (3, 3, 3, True),
            (4, 4, 4, True),
            (4, 4, 4, True),
            (5, 4, 4, False),
        ]
        + [
            (None, 4, 4, False),
            (6, 6, 1, True),
            (7, 8, 2, False),
            (8, 8, 2, True),
            (9, 9, 1, True),
        ]
    )
    assert result.filter("doc_id = 1").first().text_sha256 == sha256(b"").hexdigest()


def test_empty_input(spark):
    assert find_exact_duplicates(make_df(spark, [])).collect() == []


def test_plan_has_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        build_chunk_manifests(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "Python" not in plan and "Arrow" not in plan
