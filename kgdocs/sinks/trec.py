"""Export documents as TREC text and frequency reports as tuple lines.

A flat document renders as::

    <DOC>
    <DOCNO>subject</DOCNO>
    <TEXT>
    one line per value
    </TEXT>
    </DOC>

and a fielded one puts ``<title>`` (only when the title is not NULL) and
``<content>`` blocks inside ``<TEXT>``. Every line ends with a newline, nothing
is escaped, an empty string value gives an empty line and an empty array gives
no line. ``concat_ws`` keeps exactly that distinction: it skips NULL arguments
and empty arrays but not empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgdocs.sinks import runs


def _body(docs_title: Column, docs_content: Column, docno: Column, fielded: bool) -> Column:
    parts = [F.lit("<DOC>"), F.concat(F.lit("<DOCNO>"), docno, F.lit("</DOCNO>")), F.lit("<TEXT>")]
    if fielded:
        has_title = docs_title.isNotNull()
        parts += [F.when(has_title, F.lit("<title>")), docs_title,
                  F.when(has_title, F.lit("</title>")),
                  F.lit("<content>"), docs_content, F.lit("</content>")]
    else:
        parts += [docs_content]
    parts += [F.lit("</TEXT>"), F.lit("</DOC>")]
    return F.concat_ws("\n", *parts)


def trec_record(fielded: bool, docno="docno", title="title", content="content") -> Column:
    """The TREC text of one document, each line ended by a newline."""
    body = _body(F.col(title), F.col(content), F.col(docno), fielded)
    return F.concat(body, F.lit("\n"))


def render_trec(docs: DataFrame, fielded: bool) -> DataFrame:
    """``(docno, trec)``: one TREC record per document."""
    return docs.select("docno", trec_record(fielded).alias("trec"))


def write_trec(docs: DataFrame, root: str, fielded: bool,
               num_files: int | None = None, compression: str | None = None) -> str:
    """Write documents as TREC text files into a new run folder under ``root``.

    Documents stay in the partitions that grouping gave them, so they are shuffled
    once, and are sorted by ``docno`` there. Only ``num_files`` shuffles them again.
    The text writer adds the final newline of each record. Returns the run folder;
    the latest committed run is the current corpus.
    """
    body = _body(F.col("title"), F.col("content"), F.col("docno"), fielded)
    if num_files:
        docs = docs.repartition(num_files, "docno")
    out = docs.sortWithinPartitions("docno").select(body.alias("value"))
    path = runs.next_run_path(docs.sparkSession, root)
    w = out.write.mode("errorifexists")
    if compression:
        w = w.option("compression", compression)
    w.text(path)
    return path


def count_line(subject: Column, n: Column) -> Column:
    """``(Some(subject),n)`` or ``(None,n)``."""
    return F.when(subject.isNull(), F.concat(F.lit("(None,"), n.cast("string"), F.lit(")"))) \
        .otherwise(F.concat(F.lit("(Some("), subject, F.lit("),"), n.cast("string"), F.lit(")")))


def render_counts(counts: DataFrame, subject="subject", n="n_lines") -> DataFrame:
    """``(line, rank)`` in report order: count descending, then subject with NULL first."""
    from kgdocs.operators.ordering import with_rank
    ranked = with_rank(counts.select(subject, n),
                       [F.col(n).desc(), F.col(subject).asc_nulls_first()])
    return ranked.select(count_line(F.col(subject), F.col(n)).alias("line"), "rank")


def write_counts(counts: DataFrame, root: str, subject="subject", n="n_lines") -> str:
    """Write the report as one text file of tuple lines in report order, into a
    new run folder under ``root``.

    Rows are ranked in parallel. The report is one file, so one task writes it, in
    the order of those ranks.
    """
    ranked = render_counts(counts, subject, n)
    path = runs.next_run_path(counts.sparkSession, root)
    (ranked.repartition(1).sortWithinPartitions("rank").select("line")
     .write.mode("errorifexists").text(path))
    return path


# Sections of a document's lines, in output order.
_HEAD, _TITLE, _MIDDLE, _CONTENT, _TAIL = 0, 1, 2, 3, 4


def trec_lines(entities: DataFrame, values: DataFrame, fielded: bool) -> DataFrame:
    """``(docno, section, line_id, value)`` rows whose ``value`` strings, sorted
    by the first three columns and joined with newlines, form the TREC text.

    Header and footer rows come from ``entities`` (one per document), value
    rows from ``values``; title values are repeated in the content section.
    """
    docno = F.col("docno")
    head = [F.lit("<DOC>"), F.concat(F.lit("<DOCNO>"), docno, F.lit("</DOCNO>")), F.lit("<TEXT>")]
    if fielded:
        head += [F.when(F.col("has_title"), F.lit("<title>")), F.col("subject_title")]
        middle = F.concat_ws("\n", F.when(F.col("has_title"), F.lit("</title>")), F.lit("<content>"))
        tail = F.lit("</content>\n</TEXT>\n</DOC>")
    else:
        middle = None
        tail = F.lit("</TEXT>\n</DOC>")
    id_type = values.schema["line_id"].dataType
    no_id = F.lit(None).cast(id_type)
    parts = [
        entities.select(docno, F.lit(_HEAD).alias("section"), no_id.alias("line_id"),
                        F.concat_ws("\n", *head).alias("value")),
        entities.select(docno, F.lit(_TAIL).alias("section"), no_id.alias("line_id"),
                        tail.alias("value")),
        values.select(docno, F.lit(_CONTENT).alias("section"), "line_id", "value"),
    ]
    if fielded:
        parts.append(entities.select(docno, F.lit(_MIDDLE).alias("section"),
                                     no_id.alias("line_id"), middle.alias("value")))
        parts.append(values.where(F.col("is_title"))
                     .select(docno, F.lit(_TITLE).alias("section"), "line_id", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_trec_sorted(entities: DataFrame, values: DataFrame, root: str, fielded: bool,
                      num_files: int | None = None) -> str:
    """Write TREC text without assembling any document into one row.

    Every output line is a row keyed by ``(docno, section, line_id)``; one
    range-partitioned global sort orders them, so a very large entity is split
    over several tasks and files instead of being collected into one. Reading
    the part files in name order gives the corpus sorted by ``docno``. Returns
    the run folder written under ``root``.
    """
    spark = values.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = trec_lines(entities, values, fielded)
    out = (lines.repartitionByRange(n, "docno", "section", "line_id")
           .sortWithinPartitions("docno", "section", "line_id").select("value"))
    path = runs.next_run_path(spark, root)
    out.write.mode("errorifexists").text(path)
    return path
