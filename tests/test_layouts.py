"""Document layouts, terms, malformed lines, analysis and counts on small dumps."""

from __future__ import annotations

import json

import pytest

from kgdocs.functions import terms as T
from kgdocs.functions.text import Analyzer, Lexicon
from kgdocs.operators import documents as D
from kgdocs.operators import frequencies as Fq
from kgdocs.sinks import trec
from kgdocs.sources import statements as S

# A dump that tells the layouts apart.
DUMP = [
    '<http://ex.org/r/Blue_Lake> <http://www.w3.org/2000/01/rdf-schema#label> "Blue Lake"@en .',
    '<http://ex.org/r/Blue_Lake> <http://ex.org/p/country> <http://ex.org/r/New_Zealand> .',
    '<http://ex.org/r/Blue_Lake> <http://ex.org/p/depth> "7.5"^^<http://www.w3.org/2001/XMLSchema#double> .',
    '<http://ex.org/r/Blue_Lake> <http://ex.org/p/note> "The lake\'s water" .',
    '<http://ex.org/r/AC/DC> <http://ex.org/p/recordLabel> <http://ex.org/r/Big_Sound> .',
    '<http://ex.org/r/Empty> <http://ex.org/p/name> "" .',
    '<http://ex.org/r/Orphan> <http://ex.org/p/knows> _:b1 .',
    '_:b1 <http://ex.org/p/name> "Ghost" .',
    '<http://ex.org/r/Twice> <http://ex.org/p/note> "echo" .',
    '<http://ex.org/r/Twice> <http://ex.org/p/note> "echo" .',
    '<http://other.org/Bare> a "word" .',
]

R = "http://ex.org/r/"
EXPECTED = json.loads(json.dumps({
    "flat": {
        "~Blue_Lake": [None, ["Blue Lake", "~New_Zealand", "7.5", "The lake's water"]],
        "~AC/DC": [None, ["~Big_Sound"]],
        "~Empty": [None, []],
        "~Twice": [None, ["echo", "echo"]],
        "http://other.org/Bare": [None, ["word"]],
    },
    "flat pre": {
        "~Blue_Lake": [None, ["Blue Lake", "New Zealand", "7 5", "The lake s water"]],
        "~AC/DC": [None, ["Big Sound"]],
        "~Empty": [None, []],
        "~Twice": [None, ["echo", "echo"]],
        "http://other.org/Bare": [None, ["word"]],
    },
    "uri_title": {
        "~Blue_Lake": [["~Blue_Lake"], ["Blue Lake", "~New_Zealand", "7.5", "The lake's water"]],
        "~AC/DC": [["~AC/DC"], ["~Big_Sound"]],
        "~Empty": [["~Empty"], []],
        "~Twice": [["~Twice"], ["echo", "echo"]],
        "http://other.org/Bare": [["http://other.org/Bare"], ["word"]],
    },
    "uri_title pre": {
        "~Blue_Lake": [["Blue Lake"], ["Blue Lake", "New Zealand", "7 5", "The lake s water"]],
        "~AC/DC": [["DC"], ["Big Sound"]],
        "~Empty": [["Empty"], []],
        "~Twice": [["Twice"], ["echo", "echo"]],
        "http://other.org/Bare": [["Bare"], ["word"]],
    },
    "fielded": {
        "~Blue_Lake": [["Blue Lake"], ["Blue Lake", "~New_Zealand", "7.5", "The lake's water"]],
        "~AC/DC": [["~Big_Sound"], ["~Big_Sound"]],
        "~Empty": [[""], [""]],
        "~Twice": [None, ["echo", "echo"]],
    },
    "fielded pre": {
        "~Blue_Lake": [["Blue Lake"], ["Blue Lake", "New Zealand", "7 5", "The lake s water"]],
        "~AC/DC": [["Big Sound"], ["Big Sound"]],
        "~Empty": [[""], [""]],
        "~Twice": [None, ["echo", "echo"]],
    },
    "literal": {
        "~Blue_Lake": [["~Blue_Lake", "Blue Lake"], ["Blue Lake", "7.5", "The lake's water"]],
        "~AC/DC": [["~AC/DC"], []],
        "~Empty": [["~Empty", ""], [""]],
        "~Orphan": [["~Orphan"], []],
        "~Twice": [["~Twice"], ["echo", "echo"]],
    },
    "literal pre": {
        "~Blue_Lake": [["Blue Lake", "Blue Lake"], ["Blue Lake", "7.5", "The lake's water"]],
        "~AC/DC": [["DC"], []],
        "~Empty": [["Empty", ""], [""]],
        "~Orphan": [["Orphan"], []],
        "~Twice": [["Twice"], ["echo", "echo"]],
    },
    "analyzed": {
        "~Blue_Lake": [["http exorg r blue_lake", "blue lake"], ["blue lake", "75", "lake water"]],
        "~AC/DC": [["http exorg r ac dc"], []],
        "~Empty": [["http exorg r empty", ""], [""]],
        "~Orphan": [["http exorg r orphan"], []],
        "~Twice": [["http exorg r twice"], ["echo", "echo"]],
        "http://other.org/Bare": [["http otherorg bare"], []],
    },
    "analyzed pre": {
        "~Blue_Lake": [["blue lake", "blue lake"], ["blue lake", "75", "lake water"]],
        "~AC/DC": [["dc"], []],
        "~Empty": [["empty", ""], [""]],
        "~Orphan": [["orphan"], []],
        "~Twice": [["twice"], ["echo", "echo"]],
        "http://other.org/Bare": [["bare"], []],
    },
}).replace("~", R))

STOP = ("the", "of", "it", "ie", "doesn't")


def as_quads(lines):
    out = []
    for i, line in enumerate(lines, 1):
        head, dot = line.rsplit(" ", 1)
        out.append(f"{head} <http://ex.org/g/{i}> {dot}")
    return out


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines, 1)], "line_id bigint, line string")


def docs_of(df):
    return {r.docno: [r.title, r.content] for r in df.collect()}


@pytest.mark.parametrize("fmt", [S.TRIPLES, S.QUADS])
@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_layouts(spark, fmt, case):
    layout, _, pre = case.partition(" ")
    lines = DUMP if fmt == S.TRIPLES else as_quads(DUMP)
    st = S.typed_statements(lines_df(spark, lines), fmt)
    docs = D.build_documents(st, layout, preprocess=bool(pre), prefix="http://ex.org/",
                             analyzer=Analyzer(stop_words=STOP, stem=False))
    assert docs_of(docs) == EXPECTED[case]


TERMS = [
    ["<http://ex.org/r/A_(b)>", "http://ex.org/r/A_(b)", "A  b "],
    ["<http://ex.org/ns#BigThing>", "http://ex.org/ns#BigThing", "ns BigThing"],
    ["<http://ex.org/Caf%C3%A9>", "http://ex.org/Caf%C3%A9", "Caf C3 A9"],
    ["<http://ex.org/>", "http://ex.org/", ""],
    ["<urn:x:1>", "urn:x:1", "urn x 1"],
    ["<abc", "ab", "ab"],
    ["<", "", ""],
    ['"say \\"hi\\""@en', 'say \\"hi\\"', "say   hi  "],
    ['"Z\\u00FCrich"', "Z\\u00FCrich", "Z u00FCrich"],
    ['"a/b–c"', "a/b–c", "a b–c"],
    ['""', "", ""],
    ["_:b1", None, None],
    ["42", None, None],
]


def test_terms(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TERMS], "t string")
    got = df.select(T.decode_term("t").alias("v"), T.term_kind("t").alias("k")).collect()
    pre = df.select(T.readable_value(T.decode_term("t"), T.term_kind("t")).alias("p")).collect()
    for (term, value, with_pre), g, p in zip(TERMS, got, pre):
        assert g.v == value, term
        if value is not None:
            assert p.p == with_pre, term


ODD_LINES = [
    [S.TRIPLES, "", None],
    [S.TRIPLES, "# started 2015", None],
    [S.TRIPLES, "<s>\t<p>\t<o>\t.", None],
    [S.TRIPLES, "<s> <p> <o>.", None],
    [S.TRIPLES, '<s> <p> "open .', None],
    [S.TRIPLES, "<s> <p>", None],
    [S.TRIPLES, "<s> <p> <o> . ", "o> "],
    [S.TRIPLES, "<s> <p> <o> <g> .", "o> <g"],
    [S.TRIPLES, '<s> <p> "a b" <g> .', "a b"],
    [S.TRIPLES, "<s> <p>  <o> .", "NULL"],
    [S.QUADS, "<s> <p> <o> .", None],
    [S.QUADS, '<s> <p> "a b" .', None],
    [S.QUADS, '<s> <p> "a b" <g> .', "a b"],
]


@pytest.mark.parametrize("fmt,line,expected", ODD_LINES)
def test_malformed_lines(spark, fmt, line, expected):
    st = S.typed_statements(lines_df(spark, [line]), fmt).collect()
    if expected is None:
        assert st == []
        assert S.malformed_lines(lines_df(spark, [line]), fmt).count() == 1
    else:
        assert len(st) == 1
        assert st[0].object == (None if expected == "NULL" else expected)


ANALYSIS = [
    ["The lake of the lake", "lake lake"],
    ["the of", ""],
    ["I us", "i us"],
    ["it it's", "it"],
    ["ie i.e.", "ie"],
    ["doesn't doesn’t don't", "don't"],
    ["John’s café", "john"],
    ["U.S. 3.14 1,000", "us 314 1,000"],
    ["e-mail Blue_Lake ___ R2D2", "e mail blue_lake r2d2"],
    ["Category:Physics", "category:physics"],
    ["Z\\u00FCrich", "z u00fcrich"],
    ["İzmir", "izmir"],
    ["a" * 50 + " " + "b" * 51, "a" * 50],
]


def test_analysis(spark):
    an = Analyzer(stop_words=STOP, stem=False)
    df = spark.createDataFrame([(t,) for t, _ in ANALYSIS], "t string")
    got = [r.a for r in df.select(an.analyze("t").alias("a")).collect()]
    assert got == [e for _, e in ANALYSIS]


def test_stemming(spark):
    lex = Lexicon(headwords=frozenset("lake city walk make news new".split()),
                  irregular={"mice": "mouse"})
    an = Analyzer(stop_words=(), lexicon=lex)
    df = spark.createDataFrame([("lakes cities walked making mice",), ("news zorbs r2d2 us",)], "t string")
    got = [r.a for r in df.select(an.analyze("t").alias("a")).collect()]
    assert got == ["lake city walk make mouse", "news zorbs r2d2 us"]


def test_subject_counts(spark):
    lines = DUMP + ["", "# note", "   ", '"open x']
    counts = Fq.subject_frequencies(lines_df(spark, lines))
    report = [r.line for r in trec.render_counts(counts).orderBy("rank").collect()]
    assert report == [
        "(Some(http://ex.org/r/Blue_Lake),4)",
        "(None,3)",
        "(Some(http://ex.org/r/Twice),2)",
        "(Some(http://ex.org/r/AC/DC),1)",
        "(Some(http://ex.org/r/Empty),1)",
        "(Some(http://ex.org/r/Orphan),1)",
        "(Some(http://other.org/Bare),1)",
    ]


def test_trec_records(spark):
    st = S.typed_statements(lines_df(spark, DUMP), S.TRIPLES)
    fielded = {r.docno: r.trec for r in trec.render_trec(D.fielded_documents(st), True).collect()}
    assert fielded[R + "Empty"] == (
        f"<DOC>\n<DOCNO>{R}Empty</DOCNO>\n<TEXT>\n<title>\n\n</title>\n<content>\n\n</content>\n"
        "</TEXT>\n</DOC>\n")
    assert fielded[R + "Twice"] == (
        f"<DOC>\n<DOCNO>{R}Twice</DOCNO>\n<TEXT>\n<content>\necho\necho\n</content>\n"
        "</TEXT>\n</DOC>\n")
    flat = {r.docno: r.trec for r in trec.render_trec(D.flat_documents(st), False).collect()}
    assert flat[R + "Empty"] == f"<DOC>\n<DOCNO>{R}Empty</DOCNO>\n<TEXT>\n</TEXT>\n</DOC>\n"


def test_repartitioning_changes_nothing(spark):
    st = S.typed_statements(lines_df(spark, DUMP * 3).repartition(7), S.TRIPLES)
    a = docs_of(D.fielded_documents(st))
    b = docs_of(D.fielded_documents(st.coalesce(1)))
    assert a == b


def test_subject_length_counts_utf16(spark):
    astral = "\U0001F600"
    ok = "<" + "x" * 509 + astral + ">"       # 509 + 2 = 511 UTF-16 units
    long = "<" + "x" * 510 + astral + ">"     # 512 units
    lines = [f"{ok} <p:name> \"a\" .", f"{long} <p:name> \"b\" ."]
    st = S.typed_statements(lines_df(spark, lines), S.TRIPLES)
    docs = D.analyzed_documents(st, Analyzer())
    assert docs.count() == 1


TOKENS = [
    ["コーヒー の 店", ["コーヒー", "の", "店"]],
    ["co\u00adoperate now", ["co\u00adoperate", "now"]],
    ["می\u200cخواهم", ["می\u200cخواهم"]],
    ["cafe\u0301's 1\u2060,000", ["cafe\u0301's", "1\u2060,000"]],
    ["zero\u200bwidth", ["zero", "width"]],
]


def test_marks_and_joiners_stay_inside_words(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKENS], "t string")
    assert [r.a for r in df.select(Analyzer().tokens("t").alias("a")).collect()] == [e for _, e in TOKENS]
