"""Jobs that write files and tables: exact bytes, reruns, resumable loads."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from conftest import data_dir
from kgdocs.functions.text import Analyzer
from kgdocs.plans import queries as Q
from kgdocs.sources import files as FS
from kgdocs.sources import statements as S
from kgdocs.sources import tables

DUMP = [
    '<http://ex.org/r/A> <http://ex.org/p/name> "Alpha"@en .',
    '<http://ex.org/r/A> <http://ex.org/p/link> <http://ex.org/r/B> .',
    '',
    '<http://ex.org/r/B> <http://ex.org/p/note> "open .',
    '<http://ex.org/r/B> <http://ex.org/p/label> "Beta" .',
]


def _read_text(path):
    out = []
    for p in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(p, encoding="utf-8") as fh:
            out.append(fh.read())
    return "".join(out)


def test_file_source_reads_gzip_and_crlf(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with gzip.open(os.path.join(src, "a.nt.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(DUMP[:2]) + "\n")
    with open(os.path.join(src, "b.nt"), "wb") as fh:
        fh.write(("\r\n".join(DUMP[3:]) + "\r\n").encode("utf-8") + b"\xff\n")
    lines = FS.read_lines(spark, [src])
    assert lines.count() == 5
    docs = {r.docno: r.content for r in
            Q.D.flat_documents(S.typed_statements(lines, S.TRIPLES)).collect()}
    assert docs == {"http://ex.org/r/A": ["Alpha", "http://ex.org/r/B"],
                    "http://ex.org/r/B": ["Beta"]}


def test_fail_mode_stops_on_malformed_lines(spark):
    lines = spark.createDataFrame(list(enumerate(DUMP, 1)), "line_id bigint, line string")
    with pytest.raises(Exception, match="malformed line"):
        S.typed_statements(lines, S.TRIPLES, on_malformed=S.FAIL).count()
    good = spark.createDataFrame([(1, DUMP[0])], "line_id bigint, line string")
    assert S.typed_statements(good, S.TRIPLES, on_malformed=S.FAIL).count() == 1


def test_command_line_builds_documents(scratch):
    import subprocess
    import sys
    src = os.path.join(scratch, "dump.nt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(DUMP) + "\n")
    out = os.path.join(scratch, "out")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    res = subprocess.run([sys.executable, "-m", "kgdocs", "documents", "--layout", "fielded",
                          "--output", out, src], cwd=root, capture_output=True, text=True,
                         timeout=600)
    assert res.returncode == 0, res.stderr[-2000:]
    assert "lines=5 malformed=2" in res.stdout
    path = res.stdout.strip().split("output=")[-1]
    assert "<DOCNO>http://ex.org/r/A</DOCNO>" in _read_text(path)


def test_word_tables_are_read_whole(spark):
    from kgdocs.functions import text
    words = spark.createDataFrame([("b",), ("a",), (None,), ("a",)], "word string")
    assert text.load_stop_words(words) == ("a", "b")


def test_command_line_loads_tables(scratch):
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(scratch, "table")
    cmd = [sys.executable, "-m", "kgdocs", "load", "--tables", data_dir("sf0.001"), "--output", out]
    first = subprocess.run(cmd, cwd=root, capture_output=True, text=True, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    assert "loaded 21 files" in first.stdout
    again = subprocess.run(cmd, cwd=root, capture_output=True, text=True, timeout=600)
    assert "loaded 0 files" in again.stdout
