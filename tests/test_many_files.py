"""Test the driver overhead of reading a corpus of many small files."""

from tallypath.jobs.text import load_corpus
from tallypath.sources.corpus_files import read_corpus
from tests.support import measuring_shuffles, write_files


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path):
    input_dir = write_files(tmp_path, {f"note{n}.txt": "x" for n in range(1_280)})
    with measuring_shuffles(spark) as metrics:
        assert read_corpus(spark, input_dir).count() == 1_280
    assert metrics["tasks"] < 40


def test_corpus_files_are_listed_once_for_lines_and_summary(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {f"lot{n}/note.txt": "x" for n in range(150)}
    )
    with measuring_shuffles(spark) as metrics:
        assert (
            load_corpus(spark, input_dir, str(tmp_path / "lines"))
            .filter("tokens = 1")
            .count()
            == 150
        )
    # Each file listing runs one task per directory.
    assert metrics["tasks"] < 2 * 150
