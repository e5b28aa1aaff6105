"""Tests for the CLI, using synthetic input files."""

import pytest

from tallypath.cli import main
from tests.support import write_files

pytestmark = pytest.mark.usefixtures("spark")


def test_index_then_merge(tmp_path, capsys):
    index_args = [
        "index",
        write_files(tmp_path / "in", {"a.txt": "TCP x TCP"}),
        f"{tmp_path}/runs/1",
        "TCP",
        "UDP",
    ]
    main(index_args)
    main(
        [
            "merge",
            f"{tmp_path}/runs",
            f"{tmp_path}/merged",
            "--quarantine",
            f"{tmp_path}/bad",
        ]
    )
    assert (
        "".join(part.read_text() for part in (tmp_path / "merged").glob("part-*"))
        == "TCP\ta.txt 2\n"
    )
    with pytest.raises(SystemExit, match="1"):
        main(index_args)
    assert "already exists" in capsys.readouterr().err


def test_distance(tmp_path, capsys):
    main(["distance", write_files(tmp_path, {"graph.txt": "a=b,2\nb=c,3"}), "a", "c"])
    assert capsys.readouterr().out == "5\n"


def test_evolve(tmp_path, capsys):
    write_files(tmp_path, {"tours": "ACB ABC", "cities": "A 0 0\nB 3 4\nC 6 8"})
    options = [
        "--quarantine",
        f"{tmp_path}/bad",
        "--alphabet",
        "ABC",
        "--generations",
        "2",
    ]
    main(["evolve", f"{tmp_path}/tours", f"{tmp_path}/cities", *options])
    assert capsys.readouterr().out == "0\t10.000000\tABC\n"


def test_distance_on_stored_graph(spark, tmp_path, capsys):
    main(
        [
            "store",
            write_files(tmp_path / "text", {"graph.txt": "a=b,4;c,1\nc=b,2\n"}),
            f"{tmp_path}/stored",
        ]
    )
    for source, target in ("ab", "ba"):
        main(["distance", "--stored", f"{tmp_path}/stored", source, target])
    assert capsys.readouterr().out == "3\nunreachable\n"
