import random

import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat

from bidlane.llm import tables
from bidlane.llm.components import find_connected_components
from bidlane.llm.spans import SPANS_TYPE, merged, total_length
from bidlane.sources.scratch import create_small_dataframe
from tests.comparison import row_multiset
from tests.llm.brute_force import connected_components
from tests.llm.corpus import documents


def test_deduplicates_by_id_and_preserves_other_columns(spark):
    df = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)],
    )
    df = df.select(*reversed(df.columns))
    deduped = tables.deduplicate_by_id(df)
    assert deduped.columns == df.columns
    assert row_multiset(
        deduped.filter("row = 'other'").select("doc_id", "text")
    ) == row_multiset([(1, "b"), (2, "c"), (3, None)])


def test_join_side_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(tables, "BROADCAST_VALUES", 3)
    df = spark.range(10).toDF("doc_id")
    for n_rejected, is_broadcast in ((3, True), (4, False)):
        filtered = tables.without(df, df.filter(col("doc_id") < n_rejected))
        filtered.explain()
        assert ("Broadcast" in capsys.readouterr().out, filtered.count()) == (
            is_broadcast,
            10 - n_rejected,
        )


def test_arrow_batch_size_is_capped_unless_set_in_session(spark):
    session = spark.newSession()
    tables.configure_arrow_batch_size(session)
    texts = session.range(200, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(size for (size,) in sizes.collect()) < 1.1 * tables.BATCH_BYTES

    session.conf.set(tables.BATCH_BYTES_SETTING, "12345678")
    tables.configure_arrow_batch_size(session)
    assert session.conf.get(tables.BATCH_BYTES_SETTING) == "12345678"


def test_sanitize_text_replaces_invalid_utf8(spark):
    assert (
        spark.sql("SELECT string(X'61FF') AS text")
        .select(tables.sanitize_text())
        .first()
        .text
        == "a�"
    )


def test_merges_overlapping_and_adjacent_spans(spark):
    df = create_small_dataframe(
        spark,
        [([(8, 9), (0, 5), (1, 2), (5, 6), (8, 9)],), ([],)],
        f"spans {SPANS_TYPE}",
    )
    union = merged(col("spans"))
    assert df.select(union, total_length(union)).collect() == [
        ([(0, 6), (8, 9)], 7),
        ([], 0),
    ]


def test_merged_spans_preserve_coverage_even_for_large_arrays(spark):
    rng, span_lists = random.Random(2), []
    for count in (*range(30), 100_000):
        starts = [rng.randrange(6 * count) for _ in range(count)]
        span_lists.append([(start, start + rng.randint(1, 9)) for start in starts])
    df = create_small_dataframe(
        spark, [(spans,) for spans in span_lists], f"spans {SPANS_TYPE}"
    )
    for spans, (union,) in zip(
        span_lists, df.select(merged(col("spans"))).collect(), strict=True
    ):
        covered = sorted({pos for span in spans for pos in range(*span)})
        assert [pos for span in union for pos in range(*span)] == covered
        assert all(first.end < second.start for first, second in zip(union, union[1:]))


def test_connected_components_of_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    pairs = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 140)),
        (7000, 7001),
        (7000, 7001),
    ]
    edges = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], "id long, root long"
    )
    expected = connected_components({node for pair in pairs for node in pair}, pairs)
    assert row_multiset(find_connected_components(edges)) == row_multiset(
        item for item in expected.items() if item[0] != item[1]
    )
