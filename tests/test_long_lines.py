"""Test reading, writing and filtering of lines and lists too large for one task. The malformed lines are synthetic."""

import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallypath.operators.bloom import BloomFilter
from tallypath.operators.text import index
from tallypath.operators.text.index import Keywords
from tallypath.runtime import files
from tallypath.sources import adjacency_files, index_files, long_lines
from tallypath.sources.index_sink import IndexWriter
from tests.support import get_executed_plan, collect_sorted, write_files

BLOCKS_SCHEMA = "keyword string, block_no int, postings string"


def read_part_file_lines(directory):
    return [part.read_text().splitlines() for part in sorted(directory.glob("part-*"))]


@given(st.text("ab;\r\n", max_size=60), st.integers(1, 12))
def test_byte_ranges_cover_each_line_once_and_split_only_long_lines(text, size):
    lines, source = [], pa.BufferReader(text.encode())
    for start in range(0, len(text), size):
        for chunk in pa.table(
            long_lines._read_range_chunks(source, start, size, b";")
        ).to_pylist():
            assert not lines or chunk["starts"] or not lines[-1][-1]["ends"]
            lines.append([chunk] if chunk["starts"] else [*lines.pop(), chunk])
    reassembled = [b"".join(chunk["text"] for chunk in line).decode() for line in lines]
    assert [line for line in reassembled if line] == [
        line for line in text.splitlines() if line
    ]
    assert all(
        len(chunks) == 1 or len(line) >= size
        for chunks, line in zip(lines, reassembled)
    )


@pytest.mark.parametrize("range_bytes", [7, 90])
def test_chunked_read_matches_whole_line_read(spark, tmp_path, range_bytes):
    entries = ";".join(f"é{n},{n - 9}" for n in range(60))
    lines = [
        f"hub={entries}",
        "a=b,1",
        "",
        f"{entries}=x=y,1;;{entries};",
        f"bad={entries};z,1.5;{entries};q",
        entries,
    ]
    lines += [
        " " * 300,
        f"none={';' * 300}",
        f"{'n' * 300}=m,2",
        *(f"{n}={n + 1},1" for n in range(50)),
    ]
    file_contents = {
        "a.txt": "\N{BYTE ORDER MARK}" + "\r\n".join(lines),
        "o+n e/%41": "\r".join(lines[::-1]),
        "_no": entries,
    }
    input_dir = write_files(tmp_path, file_contents | {"small": "s=t,1\n"})
    (tmp_path / "packed.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    whole_df, chunked_df = (
        adjacency_files.read_adjacency(spark, input_dir, size)
        for size in (10**6, range_bytes)
    )
    assert chunked_df.schema.simpleString() == whole_df.schema.simpleString()
    assert collect_sorted(chunked_df.drop("line")) == collect_sorted(
        whole_df.drop("line")
    )


def test_long_lines_are_parsed_in_parallel_and_one_bad_weight_rejects_whole_line(
    spark, tmp_path
):
    entries = [f"{n},{n % 7}" for n in range(2_000_000)]
    text = f"hub={';'.join(entries)}\nbad={';'.join(entries[:1_000_000])};z,x;y,1\nlast=hub,1"
    parsed_df = adjacency_files.read_adjacency(
        spark, write_files(tmp_path, {"graph.txt": text})
    )
    agg_exprs = (
        "count(*)",
        "count_if(string(entry_no) = dst)",
        "sum(weight)",
        "collect_set(task)",
        "max(line)",
    )
    stats = collect_sorted(
        parsed_df.withColumn("task", F.spark_partition_id())
        .groupBy("src")
        .agg(*map(F.expr, agg_exprs))
    )
    total_weight = sum(n % 7 for n in range(2_000_000))
    assert [row[:4] for row in stats] == [
        (None, 1, 0, None),
        ("hub", 2_000_000, 2_000_000, total_weight),
        ("last", 1, 0, 1),
    ]
    assert len(stats[1][4]) >= 3
    assert stats[0][5].startswith("bad=") and "z,x" in stats[0][5]


@pytest.mark.parametrize("opens_in_tasks", [True, False])
def test_blocks_are_merged_into_one_sorted_line_per_keyword(
    table, tmp_path, monkeypatch, many_partitions, opens_in_tasks
):
    monkeypatch.setattr(files, "opens_in_tasks", lambda *_: opens_in_tasks)
    counts = [
        (word, f"d {n}", n % 13)
        for word, num_docs in (("TCP", 900), ("é", 4), ("LAN", 1))
        for n in range(num_docs)
    ]
    blocks_df = index.build_index_blocks(
        table(counts, "keyword string, doc string, n bigint"), postings_per_line=3
    )
    index_files.write_index(blocks_df, f"{tmp_path}/in dex%")
    sorted_counts = sorted(counts, key=lambda row: (row[2], row[1]))
    expected = [
        f"{k}\t" + " ".join(f"{doc} {n}" for w, doc, n in sorted_counts if w == k)
        for k in ("LAN", "TCP", "é")
    ]
    assert (
        sorted(
            line for part in read_part_file_lines(tmp_path / "in dex%") for line in part
        )
        == expected
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in dex%"] and (
        tmp_path / "in dex%" / "_SUCCESS"
    ).exists()


def test_line_per_block_output_preserves_block_order(table, tmp_path):
    blocks = [("K", n, f"d {n}") for n in range(30)]
    index_files.write_index(
        table(random.Random(1).sample(blocks, 30), BLOCKS_SCHEMA),
        f"{tmp_path}/out",
        line_per_block=True,
    )
    assert max(read_part_file_lines(tmp_path / "out")) == [
        f"K\td {n}" for n in range(30)
    ]


def test_failed_and_speculative_attempts_leave_no_duplicates(tmp_path):
    batch = pa.record_batch(
        {"keyword": ["A", "A", "B"], "postings": ["x 1", "y 2", "x 1"]}
    )

    def fail_after_first_batch():
        yield batch
        raise ConnectionError

    writer = IndexWriter(f"file:{tmp_path}/out")
    with pytest.raises(ConnectionError):
        writer.write(fail_after_first_batch())
    commit_message = writer.write(iter([batch]))
    _ = writer.write(iter([batch]))
    writer.commit([commit_message, writer.write(iter([]))])
    assert read_part_file_lines(tmp_path / "out") == [["A\tx 1 y 2", "B\tx 1"], []]
    assert len(list(tmp_path.rglob("*"))) == 4


def test_failed_job_commits_nothing_and_can_be_rerun(spark, tmp_path):
    blocks_df = spark.range(500).selectExpr(
        "'K' AS keyword", "id AS block_no", "if(id < 499, 'd 1', NULL) AS postings"
    )
    with pytest.raises(Exception, match="NoneType"):
        index_files.write_index(blocks_df, f"{tmp_path}/out")
    assert list(tmp_path.iterdir()) == []
    index_files.write_index(blocks_df.limit(0), f"{tmp_path}/out")
    assert index_files.read_index(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(FileExistsError):
        index_files.write_index(blocks_df, f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("max_bytes", "most_passing"), [(10**6, 0.01), (10_000, 0.25), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_passing
):
    bloom = BloomFilter(spark.range(20_000).selectExpr("string(id)"), 20_000, max_bytes)
    matches_df = spark.range(120_000).filter(bloom.may_hold(F.expr("string(id)")))
    true_positives, false_positives = matches_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives <= most_passing * 100_000


def test_large_keyword_list_filters_most_non_keywords_before_shuffle(
    spark, table, no_broadcast
):
    rng = random.Random(2)
    lines = [
        (
            f"d{n % 9}",
            " ".join([*(f"w{rng.randrange(100_000)}" for _ in range(40)), "w0"]),
        )
        for n in range(2000)
    ]
    keywords = Keywords(spark.range(0, 100_000, 20).selectExpr("concat('w', id)"))
    matches_df = index.filter_keywords(
        index.tokenize(table(lines, "doc string, text string")), keywords
    ).drop("position")
    expected = Counter(
        (doc, word)
        for doc, text in lines
        for word in text.split()
        if int(word[1:]) % 20 == 0
    )
    assert Counter(map(tuple, matches_df.collect())) == expected
    plan, shuffle_row_counts = get_executed_plan(matches_df)
    assert "regexp_extract_all" not in plan
    assert (
        expected.total()
        <= max(shuffle_row_counts)
        < expected.total() + 0.01 * 41 * len(lines)
    )


def test_large_keyword_list_filters_streaming_input(
    spark, table, tmp_path, no_broadcast
):
    table([("w20 w21 w40",)], "text string").write.parquet(f"{tmp_path}/in")
    keywords = Keywords(spark.range(0, 100_000, 20).selectExpr("concat('w', id)"))
    matches_df = keywords.keep(
        index.tokenize(spark.readStream.schema("text string").parquet(f"{tmp_path}/in"))
    )
    writer = matches_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", "parquet", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out").select("token")) == [
        ("w20",),
        ("w40",),
    ]


def test_converts_hadoop_paths_to_pyarrow_uris():
    assert files.to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
    assert files.to_arrow_uri("file:/tmp/50%") == "file:///tmp/50%25"
