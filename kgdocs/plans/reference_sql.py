"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete query over the knowledge-base tables registered as
views under their names (``triple_lines``, ``quad_lines``, ``dump_files``,
``live_changes``). The SQL slices lines with regular expressions, independently
of the Spark code, so a match between the two is a real cross-check. Tests run
both and compare; ``ORACLES`` maps query names to their SQL.
"""

from __future__ import annotations

# ASCII punctuation as an RE2 class, and a supplementary-plane class.
_PUNCT = r"[\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]"
_ASTRAL = r"[\x{10000}-\x{10FFFF}]"


def _unclosed(t: str) -> str:
    return f"({t} LIKE '\"%' AND strpos(substr({t}, 2), '\"') = 0)"


def _decode(t: str) -> str:
    return (f"CASE WHEN {t} LIKE '<%' THEN substr({t}, 2, greatest(length({t}) - 2, 0)) "
            f"WHEN {t} LIKE '\"%' AND NOT {_unclosed(t)} "
            f"THEN regexp_extract({t}, '^\"(.*)\"', 1, 's') END")


def _kind(t: str) -> str:
    return f"CASE WHEN {t} LIKE '<%' THEN 'iri' WHEN {t} LIKE '\"%' THEN 'literal' ELSE 'other' END"


def _punct(x: str) -> str:
    return f"regexp_replace({x}, '{_PUNCT}', ' ', 'g')"


def _label(x: str) -> str:
    return _punct(f"string_split({x}, '/')[-1]")


def _is_title(p: str) -> str:
    return f"(lower({p}) LIKE '%name' OR lower({p}) LIKE '%label' OR lower({p}) LIKE '%title')"


def _spaces(x: str) -> str:
    return f"(length({x}) - length(replace({x}, ' ', '')))"


def _raw(table: str, quads: bool) -> str:
    if quads:
        obj = r"regexp_extract(line, '^[^ ]* [^ ]* (.*) [^ ]* [^ ]*$', 1, 's')"
        graph = r", regexp_extract(line, '^[^ ]* [^ ]* .* ([^ ]*) [^ ]*$', 1, 's') AS graph_raw"
        n = 4
    else:
        obj = r"regexp_extract(line, '^[^ ]* [^ ]* (.*) [^ ]*$', 1, 's')"
        graph = ""
        n = 3
    return (f"SELECT line_id, split_part(line, ' ', 1) AS subject_raw, "
            f"split_part(line, ' ', 2) AS predicate_raw, {obj} AS object_raw{graph} "
            f"FROM {table} WHERE {_spaces('line')} >= {n}")


def _typed(table: str = "triple_lines", quads: bool = False) -> str:
    return (f"SELECT line_id, {_decode('subject_raw')} AS subject, "
            f"{_decode('predicate_raw')} AS predicate, {_decode('object_raw')} AS object, "
            f"{_kind('object_raw')} AS object_kind FROM ({_raw(table, quads)}) r "
            f"WHERE NOT ({_unclosed('subject_raw')} OR {_unclosed('predicate_raw')} "
            f"OR {_unclosed('object_raw')})")


def _pre_value() -> str:
    return f"CASE WHEN object_kind = 'iri' THEN {_label('object')} ELSE {_punct('object')} END"


_EMPTY = "[]::VARCHAR[]"


def _flat(typed: str, pre: bool, title: str) -> str:
    v = _pre_value() if pre else "object"
    return (f"WITH t AS ({typed}), v AS (SELECT subject, line_id, {v} AS value FROM t "
            f"WHERE subject IS NOT NULL AND object IS NOT NULL) "
            f"SELECT subject AS docno, {title} AS title, "
            f"coalesce(list(value ORDER BY line_id) FILTER (WHERE value <> ''), {_EMPTY}) AS content "
            f"FROM v GROUP BY subject")


def _fielded(typed: str, pre: bool) -> str:
    v = _pre_value() if pre else "object"
    return (f"WITH t AS ({typed}), v AS (SELECT subject, line_id, {v} AS value, "
            f"{_is_title('predicate')} AS is_title FROM t "
            f"WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL) "
            f"SELECT subject AS docno, list(value ORDER BY line_id) FILTER (WHERE is_title) AS title, "
            f"list(value ORDER BY line_id) AS content FROM v GROUP BY subject")


def _literal(typed: str, pre: bool, prefix: str = "http://kb.example/") -> str:
    subj = _label("subject") if pre else "subject"
    return (f"WITH t AS ({typed}), v AS (SELECT subject, line_id, object, "
            f"predicate IS NOT NULL AND object_kind = 'literal' AS is_lit, "
            f"coalesce({_is_title('predicate')}, false) AS is_title FROM t "
            f"WHERE subject IS NOT NULL AND starts_with(subject, '{prefix}')) "
            f"SELECT subject AS docno, list_concat([{subj}], coalesce(list(object ORDER BY line_id) "
            f"FILTER (WHERE is_lit AND is_title), {_EMPTY})) AS title, "
            f"coalesce(list(object ORDER BY line_id) FILTER (WHERE is_lit), {_EMPTY}) AS content "
            f"FROM v GROUP BY subject")


def _subject_frequencies(table: str) -> str:
    return (f"WITH l AS (SELECT line, split_part(line, ' ', 1) AS f FROM {table}) "
            f"SELECT {_decode('f')} AS subject, count(*) AS n_lines FROM l "
            f"WHERE NOT (length(line) > 0 AND length(replace(line, ' ', '')) = 0) "
            f"AND NOT {_unclosed('f')} GROUP BY 1 ORDER BY n_lines DESC, subject NULLS FIRST")


TYPED = _typed()

TRIPLE_STATEMENTS = _raw("triple_lines", False)
QUAD_STATEMENTS = _raw("quad_lines", True)
TYPED_STATEMENTS = TYPED
COMPLETE_STATEMENTS = (f"SELECT * FROM ({TYPED}) t WHERE subject IS NOT NULL "
                       f"AND predicate IS NOT NULL AND object IS NOT NULL")
MASKED_LITERAL_STATEMENTS = (
    f"SELECT line_id, subject, predicate, CASE WHEN predicate IS NOT NULL AND object_kind = "
    f"'literal' THEN object END AS object, object_kind FROM ({TYPED}) t WHERE subject IS NOT NULL")
TITLE_STATEMENTS = f"SELECT *, {_is_title('predicate')} AS is_title FROM ({TYPED}) t"
NAMESPACE_STATEMENTS = (f"SELECT * FROM ({TYPED}) t "
                        f"WHERE starts_with(subject, 'http://people.example/')")
SHORT_SUBJECT_STATEMENTS = (
    f"SELECT * FROM ({TYPED}) t WHERE subject IS NOT NULL AND length(subject) + "
    f"length(regexp_replace(subject, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) < 512")
SUBJECT_STATEMENT_COUNTS = (f"SELECT subject, count(*) AS n_statements FROM ({TYPED}) t "
                            f"GROUP BY subject")

FLAT_DOCUMENTS = _flat(TYPED, False, "NULL::VARCHAR[]")
FLAT_DOCUMENTS_PRE = _flat(TYPED, True, "NULL::VARCHAR[]")
URI_TITLE_DOCUMENTS = _flat(TYPED, False, "[subject]")
URI_TITLE_DOCUMENTS_PRE = _flat(TYPED, True, f"[{_label('subject')}]")
FIELDED_DOCUMENTS = _fielded(TYPED, False)
FIELDED_DOCUMENTS_PRE = _fielded(TYPED, True)
LITERAL_DOCUMENTS = _literal(TYPED, False)
LITERAL_DOCUMENTS_PRE = _literal(TYPED, True)

QUAD_TYPED = _typed("quad_lines", True)
QUAD_FLAT_DOCUMENTS = _flat(QUAD_TYPED, False, "NULL::VARCHAR[]")
QUAD_URI_TITLE_DOCUMENTS = _flat(QUAD_TYPED, False, "[subject]")
QUAD_FIELDED_DOCUMENTS = _fielded(QUAD_TYPED, False)
QUAD_LITERAL_DOCUMENTS = _literal(QUAD_TYPED, False)
COMBINED_DUMP_DOCUMENTS = _fielded(
    f"SELECT (0, line_id) AS line_id, subject, predicate, object, object_kind FROM ({TYPED}) a "
    f"UNION ALL SELECT (1, line_id) AS line_id, subject, predicate, object, object_kind "
    f"FROM ({QUAD_TYPED}) b", False)

SUBJECT_FREQUENCIES = _subject_frequencies("triple_lines")
QUAD_SUBJECT_FREQUENCIES = _subject_frequencies("quad_lines")
SUBJECT_COUNT_REPORT = (
    f"SELECT CASE WHEN subject IS NULL THEN '(None,' || n_lines || ')' "
    f"ELSE '(Some(' || subject || '),' || n_lines || ')' END AS line, "
    f"row_number() OVER (ORDER BY n_lines DESC, subject NULLS FIRST) AS rank "
    f"FROM ({SUBJECT_FREQUENCIES}) f")

FLAT_TREC_TEXT = (
    f"SELECT docno, '<DOC>' || chr(10) || '<DOCNO>' || docno || '</DOCNO>' || chr(10) || "
    f"'<TEXT>' || chr(10) || coalesce(list_aggregate(list_transform(content, lambda x: x || chr(10)), "
    f"'string_agg', ''), '') || '</TEXT>' || chr(10) || '</DOC>' || chr(10) AS trec "
    f"FROM ({FLAT_DOCUMENTS}) d")
FIELDED_TREC_TEXT = (
    f"SELECT docno, '<DOC>' || chr(10) || '<DOCNO>' || docno || '</DOCNO>' || chr(10) || "
    f"'<TEXT>' || chr(10) || CASE WHEN title IS NULL THEN '' ELSE '<title>' || chr(10) || "
    f"coalesce(list_aggregate(list_transform(title, lambda x: x || chr(10)), 'string_agg', ''), '') || "
    f"'</title>' || chr(10) END || '<content>' || chr(10) || "
    f"coalesce(list_aggregate(list_transform(content, lambda x: x || chr(10)), 'string_agg', ''), '') || "
    f"'</content>' || chr(10) || '</TEXT>' || chr(10) || '</DOC>' || chr(10) AS trec "
    f"FROM ({FIELDED_DOCUMENTS}) d")

NORMALIZED_LITERALS = (f"SELECT line_id, {_punct('object')} AS text FROM ({TYPED}) t "
                       f"WHERE object_kind = 'literal' AND predicate IS NOT NULL")
IRI_LABELS = (f"SELECT iri, {_label('iri')} AS label FROM (SELECT subject AS iri FROM ({TYPED}) a "
              f"WHERE subject IS NOT NULL UNION SELECT object FROM ({TYPED}) b "
              f"WHERE object_kind = 'iri') i")

PREDICATE_FREQUENCIES = (f"SELECT predicate, count(*) AS n_statements, "
                         f"count(DISTINCT subject) AS n_subjects FROM ({TYPED}) t "
                         f"WHERE predicate IS NOT NULL GROUP BY predicate")
TITLE_PREDICATES = (f"SELECT predicate, count(*) AS n_statements, "
                    f"count(*) FILTER (WHERE object_kind = 'literal') AS n_literals "
                    f"FROM ({TYPED}) t WHERE predicate IS NOT NULL AND {_is_title('predicate')} "
                    f"GROUP BY predicate")
NAMESPACE_SUBJECT_COUNTS = (
    f"SELECT CASE WHEN strpos(subject, '/') > 0 OR strpos(subject, '#') > 0 "
    f"THEN regexp_extract(subject, '^(.*[/#])', 1, 's') ELSE split_part(subject, ':', 1) END "
    f"AS namespace, count(DISTINCT subject) AS n_subjects, count(*) AS n_statements "
    f"FROM ({TYPED}) t WHERE subject IS NOT NULL GROUP BY 1")

_RAW = _raw("triple_lines", False)
_AFTER_LAST_QUOTE = "string_split(object_raw, '\"')[-1]"
LANGUAGE_TAG_COUNTS = (
    f"SELECT CASE WHEN {_AFTER_LAST_QUOTE} LIKE '@%' THEN lower(substr({_AFTER_LAST_QUOTE}, 2)) "
    f"END AS lang, count(*) AS n_literals, count(DISTINCT {_decode('subject_raw')}) AS n_subjects "
    f"FROM ({_RAW}) r WHERE object_raw LIKE '\"%' GROUP BY 1")
DATATYPE_COUNTS = (
    f"SELECT substr({_AFTER_LAST_QUOTE}, 4, length({_AFTER_LAST_QUOTE}) - 4) AS datatype, "
    f"count(*) AS n_literals FROM ({_RAW}) r WHERE object_raw LIKE '\"%' "
    f"AND {_AFTER_LAST_QUOTE} LIKE '^^<%' GROUP BY 1")

_WELL_FORMED_LINES = (
    f"SELECT l.* FROM triple_lines l JOIN ({_raw('triple_lines', False)}) r USING (line_id) "
    f"WHERE NOT ({_unclosed('subject_raw')} OR {_unclosed('predicate_raw')} "
    f"OR {_unclosed('object_raw')})")
DUPLICATE_STATEMENTS = (f"SELECT line, count(*) AS n, min(line_id) AS first_line_id, "
                        f"max(line_id) AS last_line_id FROM ({_WELL_FORMED_LINES}) w "
                        f"GROUP BY line HAVING count(*) >= 2")
DISTINCT_STATEMENTS = (f"SELECT min(line_id) AS line_id, subject, predicate, object, object_kind "
                       f"FROM ({TYPED}) t GROUP BY subject, predicate, object, object_kind")
DANGLING_OBJECT_IRIS = (
    f"WITH t AS ({TYPED}) SELECT object AS iri, count(*) AS n_links, "
    f"count(DISTINCT subject) AS n_sources FROM t WHERE object_kind = 'iri' "
    f"AND object NOT IN (SELECT subject FROM t WHERE subject IS NOT NULL) GROUP BY object")
ENTITY_DEGREES = (
    f"WITH t AS ({TYPED}), i AS (SELECT object AS entity, count(*) AS in_links FROM t "
    f"WHERE object_kind = 'iri' GROUP BY object) "
    f"SELECT subject AS entity, count(*) AS n_statements, "
    f"count(*) FILTER (WHERE object_kind = 'iri') AS out_links, "
    f"coalesce(any_value(i.in_links), 0) AS in_links FROM t LEFT JOIN i ON t.subject = i.entity "
    f"WHERE subject IS NOT NULL GROUP BY subject")
OVERSIZED_ENTITIES = (
    f"SELECT subject, count(*) AS n_statements, coalesce(sum(length(object) + "
    f"length(regexp_replace(object, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))), 0) AS n_chars "
    f"FROM ({TYPED}) t WHERE subject IS NOT NULL GROUP BY subject HAVING count(*) > 1000")
CLASS_ENTITY_COUNTS = (
    f"SELECT object AS class, count(DISTINCT subject) AS n_entities, count(*) AS n_statements "
    f"FROM ({TYPED}) t WHERE predicate = 'http://schema.example/core#type' "
    f"AND object_kind = 'iri' GROUP BY object")
TOP_SUBJECTS = (
    f"SELECT row_number() OVER (ORDER BY n_statements DESC, subject) AS rank, subject, "
    f"n_statements FROM (SELECT subject, count(*) AS n_statements FROM ({TYPED}) t "
    f"WHERE subject IS NOT NULL GROUP BY subject) c ORDER BY rank LIMIT 100")
BLANK_NODE_REPORT = (
    f"SELECT 'subject' AS role, count(*) AS n_lines, count(DISTINCT subject_raw) AS n_distinct "
    f"FROM ({_RAW}) r WHERE subject_raw LIKE '\\_:%' ESCAPE '\\' UNION ALL "
    f"SELECT 'object', count(*), count(DISTINCT object_raw) FROM ({_RAW}) r "
    f"WHERE object_raw LIKE '\\_:%' ESCAPE '\\'")


_FIRST_FIELD = "split_part(line, ' ', 1)"


def _malformed(table: str, n: int) -> str:
    obj = (r"'^[^ ]* [^ ]* (.*) [^ ]*$'" if n == 3 else r"'^[^ ]* [^ ]* (.*) [^ ]* [^ ]*$'")
    o = f"regexp_extract(line, {obj}, 1, 's')"
    s, p = "split_part(line, ' ', 1)", "split_part(line, ' ', 2)"
    return (f"CASE WHEN {_spaces('line')} < {n} THEN 'too_few_spaces' "
            f"WHEN {_unclosed(s)} OR {_unclosed(p)} OR {_unclosed(o)} THEN 'unclosed_quote' END")


MALFORMED_LINE_QUARANTINE = (
    f"SELECT line_id, file_name, line_no, line, reason FROM (SELECT *, "
    f"{_malformed('triple_lines', 3)} AS reason FROM triple_lines) m WHERE reason IS NOT NULL")

FILE_LINE_AUDIT = (
    f"WITH l AS (SELECT file_name, 'nt' AS format, {_malformed('triple_lines', 3)} AS reason, "
    f"line FROM triple_lines UNION ALL SELECT file_name, 'nq', "
    f"{_malformed('quad_lines', 4)}, line FROM quad_lines), "
    f"p AS (SELECT file_name, format, count(*) AS n_lines, count(reason) AS n_malformed, "
    f"count(DISTINCT CASE WHEN reason IS NULL THEN {_decode(_FIRST_FIELD)} END) "
    f"AS n_subjects FROM l GROUP BY file_name, format) "
    f"SELECT f.file_name, f.format, f.dataset, coalesce(p.n_lines, 0) AS n_lines, "
    f"coalesce(p.n_malformed, 0) AS n_malformed, coalesce(p.n_subjects, 0) AS n_subjects "
    f"FROM dump_files f LEFT JOIN p ON f.file_name = p.file_name AND f.format = p.format")

GRAPH_STATEMENT_COUNTS = (
    f"SELECT CASE WHEN graph_raw LIKE '<%' THEN substr(graph_raw, 2, greatest(length(graph_raw) - 2, 0)) "
    f"END AS graph, count(*) AS n_statements, count(DISTINCT {_decode('subject_raw')}) AS n_subjects "
    f"FROM ({_raw('quad_lines', True)}) r GROUP BY 1")

LIVE_CHANGE_DEDUP = ("SELECT change_id, any_value(emitted_at) AS emitted_at, "
                     "any_value(action) AS action, any_value(line) AS line "
                     "FROM live_changes GROUP BY change_id")

APPLY_LIVE_CHANGES = (
    f"WITH c AS (SELECT DISTINCT change_id, emitted_at, action, line FROM live_changes), "
    f"cr AS (SELECT change_id, emitted_at, action, split_part(line, ' ', 1) AS subject_raw, "
    f"split_part(line, ' ', 2) AS predicate_raw, "
    f"regexp_extract(line, '^[^ ]* [^ ]* (.*) [^ ]*$', 1, 's') AS object_raw FROM c "
    f"WHERE {_spaces('line')} >= 3), "
    f"v AS (SELECT * FROM cr WHERE ({_decode('subject_raw')}) IS NOT NULL), "
    f"last AS (SELECT subject_raw, predicate_raw, object_raw, "
    f"arg_max(action, (emitted_at, change_id)) AS action FROM v "
    f"GROUP BY subject_raw, predicate_raw, object_raw), "
    f"base AS (SELECT DISTINCT subject_raw, predicate_raw, object_raw FROM ({_RAW}) r) "
    f"SELECT subject_raw, predicate_raw, object_raw FROM base "
    f"WHERE (subject_raw, predicate_raw, object_raw) NOT IN "
    f"(SELECT (subject_raw, predicate_raw, object_raw) FROM last WHERE action = 'remove') "
    f"UNION SELECT subject_raw, predicate_raw, object_raw FROM last WHERE action = 'add'")

_LABELS = (f"SELECT subject AS entity, arg_min(object, line_id) AS label FROM ({TYPED}) t "
           f"WHERE predicate = 'http://schema.example/core#label' AND object_kind = 'literal' "
           f"AND subject IS NOT NULL GROUP BY subject")
REDIRECT_TARGETS = (
    f"SELECT t.line_id, t.subject AS source, t.object AS target, l.label AS target_label "
    f"FROM ({TYPED}) t LEFT JOIN ({_LABELS}) l ON l.entity = t.object "
    f"WHERE t.predicate = 'http://kb.example/prop/redirectsTo' AND t.object_kind = 'iri' "
    f"AND t.subject IS NOT NULL")
LINKED_LABEL_DOCUMENTS = _fielded(
    f"SELECT t.line_id, t.subject, t.predicate, CASE WHEN t.object_kind = 'iri' "
    f"THEN coalesce(l.label, t.object) ELSE t.object END AS object, t.object_kind "
    f"FROM ({TYPED}) t LEFT JOIN ({_LABELS}) l ON t.object_kind = 'iri' AND l.entity = t.object",
    False)

STATEMENT_TABLE_LOAD = (
    "SELECT * FROM ("
    f"SELECT 'nt' AS format, t.line_id, f.dataset, NULL::VARCHAR AS graph, t.subject, t.predicate, "
    f"t.object, t.object_kind FROM ({TYPED}) t JOIN triple_lines l USING (line_id) "
    f"JOIN dump_files f ON f.file_name = l.file_name "
    f"UNION ALL SELECT 'nq', q.line_id, f.dataset, q.graph, q.subject, q.predicate, q.object, "
    f"q.object_kind FROM (SELECT line_id, {_decode('subject_raw')} AS subject, "
    f"{_decode('predicate_raw')} AS predicate, {_decode('object_raw')} AS object, "
    f"{_kind('object_raw')} AS object_kind, {_decode('graph_raw')} AS graph "
    f"FROM ({_raw('quad_lines', True)}) r WHERE NOT ({_unclosed('subject_raw')} OR "
    f"{_unclosed('predicate_raw')} OR {_unclosed('object_raw')})) q "
    f"JOIN quad_lines l USING (line_id) JOIN dump_files f ON f.file_name = l.file_name"
    ") WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL")

ORACLES = {
    "triple_statements": TRIPLE_STATEMENTS,
    "quad_statements": QUAD_STATEMENTS,
    "typed_statements": TYPED_STATEMENTS,
    "complete_statements": COMPLETE_STATEMENTS,
    "masked_literal_statements": MASKED_LITERAL_STATEMENTS,
    "title_statements": TITLE_STATEMENTS,
    "namespace_statements": NAMESPACE_STATEMENTS,
    "short_subject_statements": SHORT_SUBJECT_STATEMENTS,
    "subject_statement_counts": SUBJECT_STATEMENT_COUNTS,
    "flat_documents": FLAT_DOCUMENTS,
    "flat_documents_pre": FLAT_DOCUMENTS_PRE,
    "uri_title_documents": URI_TITLE_DOCUMENTS,
    "uri_title_documents_pre": URI_TITLE_DOCUMENTS_PRE,
    "fielded_documents": FIELDED_DOCUMENTS,
    "fielded_documents_pre": FIELDED_DOCUMENTS_PRE,
    "literal_documents": LITERAL_DOCUMENTS,
    "literal_documents_pre": LITERAL_DOCUMENTS_PRE,
    "quad_flat_documents": QUAD_FLAT_DOCUMENTS,
    "quad_uri_title_documents": QUAD_URI_TITLE_DOCUMENTS,
    "quad_fielded_documents": QUAD_FIELDED_DOCUMENTS,
    "quad_literal_documents": QUAD_LITERAL_DOCUMENTS,
    "combined_dump_documents": COMBINED_DUMP_DOCUMENTS,
    "subject_frequencies": SUBJECT_FREQUENCIES,
    "quad_subject_frequencies": QUAD_SUBJECT_FREQUENCIES,
    "subject_count_report": SUBJECT_COUNT_REPORT,
    "flat_trec_text": FLAT_TREC_TEXT,
    "fielded_trec_text": FIELDED_TREC_TEXT,
    "normalized_literals": NORMALIZED_LITERALS,
    "iri_labels": IRI_LABELS,
    "predicate_frequencies": PREDICATE_FREQUENCIES,
    "title_predicates": TITLE_PREDICATES,
    "namespace_subject_counts": NAMESPACE_SUBJECT_COUNTS,
    "language_tag_counts": LANGUAGE_TAG_COUNTS,
    "datatype_counts": DATATYPE_COUNTS,
    "duplicate_statements": DUPLICATE_STATEMENTS,
    "distinct_statements": DISTINCT_STATEMENTS,
    "dangling_object_iris": DANGLING_OBJECT_IRIS,
    "entity_degrees": ENTITY_DEGREES,
    "oversized_entities": OVERSIZED_ENTITIES,
    "class_entity_counts": CLASS_ENTITY_COUNTS,
    "top_subjects": TOP_SUBJECTS,
    "blank_node_report": BLANK_NODE_REPORT,
    "malformed_line_quarantine": MALFORMED_LINE_QUARANTINE,
    "file_line_audit": FILE_LINE_AUDIT,
    "graph_statement_counts": GRAPH_STATEMENT_COUNTS,
}


# --- text analysis ------------------------------------------------------------------
# RE2 form of the word tokenizer: word letters (letters and marks outside the
# scripts that are segmented per character), digit runs joined by mid-number
# punctuation, connector runs, katakana runs, and single ideographs / hiragana.
_NOT_WORD_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_LETTER = rf"(?:[^\P{{L}}{_NOT_WORD_SCRIPTS}]|\p{{M}})"
TOKEN_PATTERN_RE2 = (
    rf"(?:{_LETTER}+(?:[.:'’＇·‘]{_LETTER}+)*|\p{{Nd}}+(?:[.,;'’＇‘]\p{{Nd}}+)*|[_\p{{Pc}}]+)+"
    r"|\p{Katakana}+"
    r"|[\p{Han}\p{Hiragana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)

# One row of word tables, cross-joined where analysis needs them.
_WORDS = ("SELECT (SELECT coalesce(list(word), []) FROM stop_words) AS stop, "
          "(SELECT coalesce(list(word), []) FROM lexicon WHERE root IS NULL) AS heads, "
          "(SELECT coalesce(list(word ORDER BY word), []) FROM lexicon WHERE root IS NOT NULL) AS irr_w, "
          "(SELECT coalesce(list(root ORDER BY word), []) FROM lexicon WHERE root IS NOT NULL) AS irr_r")


def _tokens_sql(text: str) -> str:
    pattern = TOKEN_PATTERN_RE2.replace("'", "''")
    raw = f"regexp_extract_all(translate({text}, 'İΣ', 'iσ'), '{pattern}')"
    kept = (f"list_filter({raw}, lambda t: regexp_matches(t, '[\\p{{L}}\\p{{Nd}}]') "
            f"AND length(t) <= 50)")
    return f"list_transform({kept}, lambda t: lower(t))"


def _no_stop_sql(text: str) -> str:
    return f"list_filter({_tokens_sql(text)}, lambda t: NOT list_contains(w.stop, t))"


def _clean_sql(text: str) -> str:
    b = f"list_filter({_no_stop_sql(text)}, lambda t: length(t) BETWEEN 1 AND 50)"
    s = f"list_transform({b}, lambda t: regexp_replace(t, '[''’＇]s$', ''))"
    return f"list_filter({s}, lambda t: regexp_matches(t, '^[\\x20-\\x7E]*$'))"


def _stem_sql(t: str) -> str:
    cands = (f"[CASE WHEN ends_with({t}, 'ies') THEN left({t}, length({t}) - 3) || 'y' END, "
             f"CASE WHEN ends_with({t}, 'es') THEN left({t}, length({t}) - 2) END, "
             f"CASE WHEN ends_with({t}, 's') THEN left({t}, length({t}) - 1) END, "
             f"CASE WHEN ends_with({t}, 'ed') THEN left({t}, length({t}) - 2) END, "
             f"CASE WHEN ends_with({t}, 'ed') THEN left({t}, length({t}) - 2) || 'e' END, "
             f"CASE WHEN ends_with({t}, 'ing') THEN left({t}, length({t}) - 3) END, "
             f"CASE WHEN ends_with({t}, 'ing') THEN left({t}, length({t}) - 3) || 'e' END]")
    return (f"CASE WHEN NOT regexp_matches({t}, '^[a-z]{{3,}}$') THEN {t} "
            f"WHEN list_contains(w.irr_w, {t}) THEN w.irr_r[list_position(w.irr_w, {t})] "
            f"WHEN list_contains(w.heads, {t}) THEN {t} "
            f"ELSE coalesce(list_filter({cands}, lambda c: list_contains(w.heads, c))[1], {t}) END")


def _analyze_sql(text: str) -> str:
    stemmed = f"list_transform({_clean_sql(text)}, lambda t: {_stem_sql('t')})"
    return f"array_to_string(list_transform({stemmed}, lambda t: replace(t, '.', '')), ' ')"


_LITS = (f"SELECT line_id, object AS text FROM ({TYPED}) t "
         f"WHERE object_kind = 'literal' AND predicate IS NOT NULL")

LITERAL_TOKENS = f"SELECT line_id, {_tokens_sql('text')} AS tokens FROM ({_LITS}) l"
TOKENS_WITHOUT_STOP_WORDS = (f"SELECT line_id, {_no_stop_sql('text')} AS tokens "
                             f"FROM ({_LITS}) l, ({_WORDS}) w")
CLEAN_LITERAL_TOKENS = (f"SELECT line_id, {_clean_sql('text')} AS tokens "
                        f"FROM ({_LITS}) l, ({_WORDS}) w")
TOKEN_STEMS = (f"SELECT token, {_stem_sql('token')} AS stem "
               f"FROM (SELECT DISTINCT unnest(tokens) AS token FROM ({CLEAN_LITERAL_TOKENS}) c) u, "
               f"({_WORDS}) w WHERE regexp_matches(token, '^[a-z]{{3,}}$')")
ANALYZED_LITERALS = (f"SELECT line_id, {_analyze_sql('text')} AS text "
                     f"FROM ({_LITS}) l, ({_WORDS}) w")


def _analyzed_documents(typed: str, pre: bool) -> str:
    subj = _label("subject") if pre else "subject"
    utf16 = (f"length(subject) + length(regexp_replace(subject, "
             f"'[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))")
    return (f"WITH t AS ({typed}), e AS (SELECT * FROM t WHERE subject IS NOT NULL AND {utf16} < 512), "
            f"v AS (SELECT e.subject, e.line_id, {_analyze_sql('e.object')} AS value, "
            f"coalesce({_is_title('e.predicate')}, false) AS is_title FROM e, ({_WORDS}) w "
            f"WHERE e.predicate IS NOT NULL AND e.object_kind = 'literal'), "
            f"s AS (SELECT DISTINCT subject FROM e), "
            f"st AS (SELECT subject, {_analyze_sql(subj)} AS stitle FROM s, ({_WORDS}) w), "
            f"g AS (SELECT subject, list(value ORDER BY line_id) FILTER (WHERE is_title) AS tv, "
            f"list(value ORDER BY line_id) AS cv FROM v GROUP BY subject) "
            f"SELECT st.subject AS docno, list_concat([st.stitle], coalesce(g.tv, {_EMPTY})) AS title, "
            f"coalesce(g.cv, {_EMPTY}) AS content FROM st LEFT JOIN g USING (subject)")


ANALYZED_DOCUMENTS = _analyzed_documents(TYPED, False)
ANALYZED_DOCUMENTS_PRE = _analyzed_documents(TYPED, True)
QUAD_ANALYZED_DOCUMENTS = _analyzed_documents(QUAD_TYPED, False)

_DOC_TERMS = (f"SELECT docno, unnest(list_filter(flatten(list_transform(list_concat(coalesce(title, "
              f"{_EMPTY}), content), lambda v: string_split(v, ' '))), lambda x: x <> '')) AS term "
              f"FROM ({ANALYZED_DOCUMENTS}) d")
_CONTENT_TERMS = (f"SELECT docno, unnest(list_filter(flatten(list_transform(content, "
                  f"lambda v: string_split(v, ' '))), lambda x: x <> '')) AS term "
                  f"FROM ({ANALYZED_DOCUMENTS}) d")
CORPUS_VOCABULARY = (f"SELECT term, count(DISTINCT docno) AS df, count(*) AS cf "
                     f"FROM ({_DOC_TERMS}) x GROUP BY term")
DOCUMENT_LENGTHS = (
    f"SELECT docno, "
    f"len(list_filter(flatten(list_transform(coalesce(title, {_EMPTY}), lambda v: string_split(v, ' '))), lambda x: x <> '')) AS title_terms, "
    f"len(list_filter(flatten(list_transform(content, lambda v: string_split(v, ' '))), lambda x: x <> '')) AS content_terms, "
    f"len(content) AS n_values FROM ({ANALYZED_DOCUMENTS}) d")
ENTITY_TERM_FREQUENCIES = (f"SELECT docno, term, count(*) AS tf FROM ({_CONTENT_TERMS}) x "
                           f"GROUP BY docno, term")
INVERTED_INDEX_POSTINGS = (
    f"SELECT term, count(*) AS df, list({{'docno': docno, 'tf': tf}} ORDER BY docno) AS postings "
    f"FROM ({ENTITY_TERM_FREQUENCIES}) f GROUP BY term")

ORACLES.update({
    "analyzed_documents": ANALYZED_DOCUMENTS,
    "analyzed_documents_pre": ANALYZED_DOCUMENTS_PRE,
    "quad_analyzed_documents": QUAD_ANALYZED_DOCUMENTS,
})


# --- live feed ----------------------------------------------------------------------

_CHANGES = "SELECT DISTINCT change_id, emitted_at, action, line FROM live_changes"
_CHANGE_TERMS = (
    f"SELECT change_id, emitted_at, action, split_part(line, ' ', 1) AS subject_raw, "
    f"split_part(line, ' ', 2) AS predicate_raw, "
    f"regexp_extract(line, '^[^ ]* [^ ]* (.*) [^ ]*$', 1, 's') AS object_raw "
    f"FROM ({_CHANGES}) c WHERE {_spaces('line')} >= 3")
_VALID_CHANGES = f"SELECT * FROM ({_CHANGE_TERMS}) x WHERE ({_decode('subject_raw')}) IS NOT NULL"

STREAMING_SUBJECT_COUNTS = (
    f"SELECT {_decode('subject_raw')} AS subject, count(*) FILTER (WHERE action = 'add') AS n_added, "
    f"count(*) FILTER (WHERE action = 'remove') AS n_removed, "
    f"count(*) FILTER (WHERE action = 'add') - count(*) FILTER (WHERE action = 'remove') AS net "
    f"FROM ({_VALID_CHANGES}) v GROUP BY 1")
STREAMING_CHANGE_WINDOWS = (
    f"SELECT date_trunc('hour', emitted_at) AS window_start, "
    f"count(*) FILTER (WHERE action = 'add') AS n_add, "
    f"count(*) FILTER (WHERE action = 'remove') AS n_remove FROM ({_CHANGES}) c GROUP BY 1")
STREAMING_MALFORMED_QUARANTINE = (
    f"SELECT change_id, emitted_at, line, reason FROM (SELECT *, CASE WHEN "
    f"({_malformed('live_changes', 3)}) IS NOT NULL THEN 'malformed_line' "
    f"WHEN action IS NULL OR action NOT IN ('add', 'remove') THEN 'bad_action' END AS reason "
    f"FROM ({_CHANGES}) c) q WHERE reason IS NOT NULL")

_ORD_TYPE = "STRUCT(src INTEGER, lid BIGINT, e TIMESTAMPTZ, cid BIGINT)"
_MERGED = (
    f"WITH last AS (SELECT subject_raw, predicate_raw, object_raw, "
    f"arg_max({{'action': action, 'e': emitted_at, 'cid': change_id}}, (emitted_at, change_id)) AS l "
    f"FROM ({_VALID_CHANGES}) v GROUP BY subject_raw, predicate_raw, object_raw), "
    f"base AS (SELECT subject_raw, predicate_raw, object_raw, min(line_id) AS first "
    f"FROM ({_RAW}) r GROUP BY subject_raw, predicate_raw, object_raw) "
    f"SELECT subject_raw, predicate_raw, object_raw, CASE WHEN first IS NOT NULL "
    f"THEN {{'src': 0, 'lid': first, 'e': NULL, 'cid': NULL}}::{_ORD_TYPE} "
    f"ELSE {{'src': 1, 'lid': NULL, 'e': (l).e, 'cid': (l).cid}}::{_ORD_TYPE} END AS line_id "
    f"FROM base FULL OUTER JOIN last USING (subject_raw, predicate_raw, object_raw) "
    f"WHERE l IS NULL OR (l).action = 'add'")
_MERGED_TYPED = (
    f"SELECT line_id, {_decode('subject_raw')} AS subject, {_decode('predicate_raw')} AS predicate, "
    f"{_decode('object_raw')} AS object, {_kind('object_raw')} AS object_kind FROM ({_MERGED}) m "
    f"WHERE NOT ({_unclosed('subject_raw')} OR {_unclosed('predicate_raw')} "
    f"OR {_unclosed('object_raw')})")
STREAMING_DOCUMENT_UPSERTS = _fielded(_MERGED_TYPED, False)
REFRESH_CHANGED_DOCUMENTS = (
    f"WITH touched AS (SELECT DISTINCT {_decode('subject_raw')} AS docno FROM ({_VALID_CHANGES}) v), "
    f"d AS ({_fielded(f'SELECT * FROM ({_MERGED_TYPED}) mt WHERE subject IN (SELECT docno FROM touched)', False)}) "
    f"SELECT t.docno, d.title, d.content, d.docno IS NULL AS deleted "
    f"FROM touched t LEFT JOIN d ON d.docno = t.docno")

APPROX_TOP_PREDICATES = (f"SELECT predicate, count(*) AS est_count FROM ({TYPED}) t "
                         f"WHERE predicate IS NOT NULL GROUP BY predicate "
                         f"ORDER BY est_count DESC, predicate LIMIT 20")

REDIRECT_CLOSURE = (
    f"WITH RECURSIVE e AS (SELECT subject AS source, arg_min(object, line_id) AS target "
    f"FROM ({TYPED}) t WHERE predicate = 'http://kb.example/prop/redirectsTo' "
    f"AND object_kind = 'iri' AND subject IS NOT NULL GROUP BY subject), "
    f"walk(source, node, hops) AS (SELECT source, target, 1 FROM e UNION ALL "
    f"SELECT w.source, e.target, w.hops + 1 FROM walk w JOIN e ON e.source = w.node "
    f"WHERE w.hops <= (SELECT count(*) FROM e)), "
    f"ends AS (SELECT source, node, hops FROM walk WHERE node NOT IN (SELECT source FROM e)) "
    f"SELECT e.source, ends.node AS final, ends.hops FROM e LEFT JOIN ends USING (source)")

SAME_AS_CLUSTERS = (
    f"WITH RECURSIVE s AS (SELECT subject AS a, object AS b FROM ({TYPED}) t "
    f"WHERE predicate = 'http://schema.example/core#sameAs' AND object_kind = 'iri' "
    f"AND subject IS NOT NULL), e AS (SELECT a, b FROM s UNION SELECT b, a FROM s), "
    f"reach(node, other) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM reach r "
    f"JOIN e ON e.a = r.other) SELECT node AS iri, min(other) AS cluster FROM reach GROUP BY node")

ORACLES.update({
    "approx_top_predicates": APPROX_TOP_PREDICATES,
})


# --- search ---------------------------------------------------------------------

# Every document with a word of the query is scored.
ENTITY_SEARCH_RUN = f"""
WITH t AS ({TYPED}),
sources AS (SELECT DISTINCT subject FROM t WHERE subject IS NOT NULL AND object_kind = 'iri'
            AND predicate = 'http://kb.example/prop/redirectsTo'),
labels AS (SELECT subject AS query, min(line_id) AS line_id FROM t SEMI JOIN sources USING (subject)
           WHERE predicate = 'http://schema.example/core#label' AND object_kind = 'literal' GROUP BY subject),
asked AS (SELECT DISTINCT query, unnest(string_split(text, ' ')) AS term FROM labels JOIN ({ANALYZED_LITERALS}) a USING (line_id)),
docs AS (SELECT docno, content FROM ({ANALYZED_DOCUMENTS}) d WHERE docno NOT IN (SELECT subject FROM sources)),
words AS (SELECT docno, term FROM (SELECT docno, unnest(string_split(array_to_string(content, ' '), ' ')) AS term FROM docs) w
          WHERE term <> ''),
lengths AS (SELECT d.docno, count(w.term) AS len FROM docs d LEFT JOIN words w USING (docno) GROUP BY d.docno),
totals AS (SELECT count(*) AS n, avg(len) AS avg_len FROM lengths),
tf AS (SELECT docno, term, count(*) AS tf FROM words GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scores AS (SELECT query, docno, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / avg_len))) AS score
           FROM asked JOIN tf USING (term) JOIN df USING (term) JOIN lengths USING (docno), totals GROUP BY query, docno),
ranked AS (SELECT query, docno, row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, docno) AS rank, score FROM scores)
SELECT * FROM ranked WHERE rank <= 10"""

# --- structure of the link graph ------------------------------------------------

_BOTH_DUMPS = (f"SELECT subject, predicate, object, object_kind FROM ({TYPED}) a UNION ALL "
               f"SELECT subject, predicate, object, object_kind FROM ({QUAD_TYPED}) b")

# Every path of two links is listed and looked up.
LINK_RULES = f"""
WITH l AS (SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM ({_BOTH_DUMPS}) t
           WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object_kind = 'iri' AND subject <> object),
paths AS (SELECT a.s AS x, a.p AS p1, b.p AS p2, b.o AS z FROM l a JOIN l b ON a.o = b.s WHERE a.s <> b.o),
n AS (SELECT p1, p2, count(*) AS n_paths FROM paths GROUP BY ALL),
c AS (SELECT p1, p2, l.p AS p3, count(*) AS n_closed FROM paths JOIN l ON l.s = x AND l.o = z GROUP BY ALL)
SELECT p1, p2, p3, n_paths, n_closed, n_closed / n_paths AS confidence FROM c JOIN n USING (p1, p2)"""

ORACLES["link_rules"] = LINK_RULES

# --- suggestions of a search box ------------------------------------------------

NAME_COMPLETIONS = f"""
WITH t AS ({TITLE_STATEMENTS}),
names AS (SELECT DISTINCT subject AS entity,
                 trim(regexp_replace(lower(object), '[\\x09-\\x0D\\x{{85}}\\pZ]+', ' ', 'g')) AS name
          FROM t WHERE subject IS NOT NULL AND is_title AND object_kind = 'literal'),
links AS (SELECT object AS entity, count(DISTINCT subject) AS n_links FROM t
          WHERE object_kind = 'iri' AND subject <> object GROUP BY ALL),
begun AS (SELECT entity, name, substring(name, 1, n) AS prefix
          FROM (SELECT *, unnest(range(1, length(name) + 1)) AS n FROM names)),
best AS (SELECT prefix, entity, name FROM begun
         QUALIFY row_number() OVER (PARTITION BY prefix, entity ORDER BY length(name), name) = 1)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY coalesce(n_links, 0) DESC, entity) AS rank,
       entity, name, coalesce(n_links, 0) AS n_links
FROM best LEFT JOIN links USING (entity) QUALIFY rank <= 10"""
ORACLES["name_completions"] = NAME_COMPLETIONS
