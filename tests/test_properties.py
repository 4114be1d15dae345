"""Properties of the layouts over generated dumps, malformed lines included."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kgdocs.operators import documents as D
from kgdocs.operators import frequencies as Fq
from kgdocs.sources import statements as S

NAMES = st.sampled_from(["A", "B", "C_(x)", "d/e", "Ünï", ""])
PREDS = st.sampled_from(["<http://ex.org/p/name>", "<http://ex.org/p/subTitle>",
                         "<http://ex.org/p/link>", "a", '"q"'])
WORDS = st.text(alphabet=st.sampled_from(list("ab .,'\"é")), max_size=8)


@st.composite
def lines(draw):
    kind = draw(st.integers(0, 9))
    s = draw(st.sampled_from(["<http://ex.org/r/{}>", "_:{}", '"{}"', "{}"])).format(draw(NAMES))
    p = draw(PREDS)
    if kind == 0:
        return draw(st.sampled_from(["", "# note", "   ", "<s> <p>", '"open x', "<s>\t<p>\t<o> ."]))
    o = draw(st.one_of(
        st.builds(lambda n: f"<http://ex.org/r/{n}>", NAMES),
        st.builds(lambda w: f'"{w}"', WORDS),
        st.builds(lambda w: f'"{w}"@en', WORDS),
        st.just("_:b")))
    return f"{s} {p} {o} ."


def frame(spark, ls, quads=False):
    if quads:
        ls = [l[:-2] + " <http://ex.org/g> ." if l.endswith(" .") else l for l in ls]
    return spark.createDataFrame(list(enumerate(ls, 1)), "line_id bigint, line string")


def docs(df):
    return {r.docno: (r.title, r.content) for r in df.collect()}


SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@settings(**SETTINGS)
@given(st.lists(lines(), min_size=1, max_size=25))
def test_layout_properties(spark, ls):
    tri = S.typed_statements(frame(spark, ls), S.TRIPLES)
    quad = S.typed_statements(frame(spark, ls, quads=True), S.QUADS)
    # triples and quads of the same statements give the same documents
    assert docs(D.fielded_documents(tri)) == docs(D.fielded_documents(quad))
    # the fielded title is a sub-bag of the content
    for title, content in docs(D.fielded_documents(tri)).values():
        assert not (Counter(title or []) - Counter(content))
    # flat and uri_title documents hold the same content
    flat = docs(D.flat_documents(tri))
    uri = docs(D.uri_title_documents(tri))
    assert {k: v[1] for k, v in flat.items()} == {k: v[1] for k, v in uri.items()}
    # repartitioning changes nothing
    assert docs(D.fielded_documents(tri.repartition(3))) == docs(D.fielded_documents(tri))


@settings(**SETTINGS)
@given(st.lists(lines(), min_size=1, max_size=25))
def test_subject_counts_cover_kept_lines(spark, ls):
    counts = Fq.subject_frequencies(frame(spark, ls))
    total = sum(r.n_lines for r in counts.collect())
    dropped = sum(1 for l in ls if (l and not l.strip(" ")) or
                  (l.split(" ", 1)[0].startswith('"') and l.split(" ", 1)[0].count('"') == 1))
    assert total == len(ls) - dropped
