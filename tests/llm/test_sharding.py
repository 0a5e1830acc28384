import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gatelag.llm import queries
from gatelag.llm.sharding import assign_shards, schedule_longest_first, shard_documents
from tests.llm.support import make_df, stored, count_rows_by, with_conflicting_columns


def get_shard_sizes(rows) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in ascending order."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return sorted(sum(row.size for row in shard) for shard in shards.values())


def test_assigns_each_item_to_least_loaded_shard():
    assert schedule_longest_first([7, 5, 4, 3, 1], [0, 0]) == [0, 1, 1, 0, 1]
    assert schedule_longest_first([4, 4, 4], [9, 0, 0], first_shard=2) == [2, 1, 2]


def test_corpus_shards_are_balanced_and_colocate_duplicates(spark, medium_dir):
    texts = dict(stored(medium_dir, "documents", "doc_id", "text"))
    rows = queries.balanced_shards(spark, medium_dir).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 8 and shard_sizes[-1] < 1.01 * shard_sizes[0]


def test_hot_key_gets_dedicated_shard_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = ["copy " * 10] * 4000 + [
        f"{n} {'x' * rng.randrange(90)}" for n in range(8000)
    ]
    docs = make_df(spark, enumerate(texts))
    rows = assign_shards(docs, 4).collect()
    *other_sizes, hot_shard_size = get_shard_sizes(rows)
    assert hot_shard_size == 4000 * 51 and other_sizes[-1] < 1.005 * other_sizes[0]
    assert count_rows_by(assign_shards(docs.repartition(3), 4)) == Counter(
        map(tuple, rows)
    )


def test_colocates_rows_by_custom_key(spark):
    docs = make_df(spark, [(n, "x" * n, [None, "a", "b"][n % 3]) for n in range(30)])
    assignments = assign_shards(docs, 3, together=F.col("source")).collect()
    assert (
        len({(row.doc_id % 3, row.shard) for row in assignments})
        == len({row.shard for row in assignments})
        == 3
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "é"),
        (4, "x" * 2_000_000),
        (5, "ab"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    assert get_shard_sizes(assign_shards(docs).collect()) == [2, 3, 9, 2_000_001]
    sharded = shard_documents(docs)
    assert sorted(sharded.columns) == sorted(docs.columns)
    assignments = count_rows_by(sharded, "doc_id", "text", "shard", "slot")
    assert Counter(row[:2] for row in assignments) == Counter(rows) and len(
        {row[2:] for row in assignments}
    ) == len(rows)


def test_empty_input(spark):
    assert assign_shards(make_df(spark, [])).collect() == []
