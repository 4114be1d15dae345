"""Command line: build documents or the subject report from dump files.

    python -m kgdocs documents --layout fielded [--pre] [--format nq]
        [--prefix http://kb.example/] [--stop-words FILE] [--lexicon FILE]
        [--sorted-lines] [--fail-on-malformed] [--quads INPUT] --output OUT INPUT...
    python -m kgdocs subjects --output OUT INPUT...
    python -m kgdocs load --tables KB --output OUT
    python -m kgdocs refresh --tables KB --output OUT

INPUT is any mix of files, folders and globs (gzip and bzip2 are read as is).
KB is a knowledge-base folder of Parquet tables (triple_lines, quad_lines,
dump_files, live_changes). ``load`` writes the typed statement table and
resumes after a stop; ``refresh`` applies the live feed to a versioned
document table.
Word tables are Parquet tables: stop words with a ``word`` column, a lexicon
with ``word`` and ``root``. Output goes to a new run folder under OUT.
"""

from __future__ import annotations

import argparse
import sys

from kgdocs.config import build_session
from kgdocs.functions.text import Analyzer, load_lexicon, load_stop_words
from kgdocs.operators.documents import LAYOUTS
from kgdocs.plans import jobs
from kgdocs.sources import statements as S
from kgdocs.sources import tables
from kgdocs.sources.files import read_lines


def _analyzer(spark, stop_path, lexicon_path):
    stop = spark.read.parquet(stop_path) if stop_path else spark.createDataFrame([], "word string")
    lex = (spark.read.parquet(lexicon_path) if lexicon_path
           else spark.createDataFrame([], "word string, root string"))
    return Analyzer(stop_words=load_stop_words(stop), lexicon=load_lexicon(lex))


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="kgdocs", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = ap.add_subparsers(dest="command", required=True)
    d = sub.add_parser("documents", help="build entity documents as TREC text")
    d.add_argument("--layout", choices=LAYOUTS, required=True)
    d.add_argument("--pre", action="store_true", help="reduce values to readable words")
    d.add_argument("--format", choices=[S.TRIPLES, S.QUADS], default=S.TRIPLES)
    d.add_argument("--prefix", help="subject namespace for the literal layout")
    d.add_argument("--stop-words", help="Parquet table of stop words")
    d.add_argument("--lexicon", help="Parquet table of the lexicon")
    d.add_argument("--sorted-lines", action="store_true",
                   help="write lines through one global sort (entities of any size)")
    d.add_argument("--fail-on-malformed", action="store_true")
    d.add_argument("--quads", action="append", help="N-Quads files to combine with N-Triples inputs")
    d.add_argument("--output", required=True)
    d.add_argument("inputs", nargs="+")
    c = sub.add_parser("subjects", help="count lines per subject")
    c.add_argument("--output", required=True)
    c.add_argument("inputs", nargs="+")
    for name, text in (("load", "load both dumps into a typed statement table"),
                       ("refresh", "apply the live feed to the fielded document table")):
        t = sub.add_parser(name, help=text)
        t.add_argument("--tables", required=True)
        t.add_argument("--output", required=True)
    args = ap.parse_args(argv)

    spark = build_session("kgdocs")
    if args.command == "load":
        loaded = jobs.load_statement_table(spark, args.tables, args.output)
        print(f"loaded {loaded} files")
        return 0
    if args.command == "refresh":
        path = jobs.refresh_documents_job(spark, tables.triple_lines(spark, args.tables),
                                          tables.live_changes(spark, args.tables), args.output)
        print(path)
        return 0
    lines = read_lines(spark, args.inputs)
    if args.command == "subjects":
        print(jobs.subject_report_job(lines, args.output))
        return 0
    analyzer = _analyzer(spark, args.stop_words, args.lexicon) if args.layout == "analyzed" else None
    res = jobs.document_job(lines, args.output, args.layout, fmt=args.format,
                            preprocess=args.pre, prefix=args.prefix, analyzer=analyzer,
                            sorted_lines=args.sorted_lines,
                            quad_lines=read_lines(spark, args.quads) if args.quads else None,
                            on_malformed=S.FAIL if args.fail_on_malformed else S.DROP)
    print(f"lines={res.lines} malformed={res.malformed} output={res.documents_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
