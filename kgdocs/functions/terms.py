"""Column expressions over RDF statement terms.

A term is one whitespace-free field of an N-Triples or N-Quads line. It is
classified by its first character only: ``<`` opens an IRI, ``"`` opens a
literal, and anything else (blank nodes ``_:b``, bare words, numbers, the empty
string) has no usable value. Every function here returns a ``Column`` built
from Spark's built-in string functions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kgdocs.functions._cols import as_col

# The 32 ASCII punctuation characters (Java's \p{Punct}).
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PUNCT_PATTERN = r"\p{Punct}"

IRI = "iri"
LITERAL = "literal"
OTHER = "other"


def opens_iri(term) -> Column:
    return as_col(term).startswith("<")


def opens_literal(term) -> Column:
    return as_col(term).startswith('"')


def byte_slice(text: Column, start: Column, length: Column) -> Column:
    """``length`` bytes of ``text`` from 1-based byte ``start``.

    Used only where both ends sit next to an ASCII delimiter (space, quote,
    angle bracket), so UTF-8 characters are never cut. Byte offsets come from
    ``octet_length``, which is constant-time, where character offsets would
    walk the whole string each time.
    """
    return text.cast("binary").substr(start, length).cast("string")


def unclosed_quote(term) -> Column:
    """True when the term starts with a double quote that is never closed
    (its last quote is its first character)."""
    t = as_col(term)
    after_last = F.substring_index(t, '"', -1)
    return t.startswith('"') & (F.octet_length(after_last) == F.octet_length(t) - 1)


def literal_text(term) -> Column:
    """Text between the opening quote and the *last* quote of a literal term.

    Language tags and datatypes after the last quote are dropped; escapes
    such as ``\\"`` and ``\\uXXXX`` stay undecoded.
    """
    t = as_col(term)
    after_last = F.substring_index(t, '"', -1)
    return byte_slice(t, F.lit(2), F.octet_length(t) - F.octet_length(after_last) - 2)


def iri_text(term) -> Column:
    """The term without its first and last character."""
    t = as_col(term)
    by_bytes = byte_slice(t, F.lit(2), F.octet_length(t) - 2)
    by_chars = t.substr(F.lit(2), F.length(t) - 2)
    # the last character is one byte when it is the closing bracket
    return F.when(t.endswith(">") | (F.length(t) <= 1), by_bytes).otherwise(by_chars)


def decode_term(term) -> Column:
    """Value of a term: IRI text, literal text, or NULL for anything else
    (including a literal whose quote is never closed)."""
    t = as_col(term)
    return (F.when(opens_iri(t), iri_text(t))
            .when(opens_literal(t) & ~unclosed_quote(t), literal_text(t)))


def term_kind(term) -> Column:
    """``iri``, ``literal`` or ``other``, by the term's first character."""
    t = as_col(term)
    return (F.when(opens_iri(t), F.lit(IRI))
            .when(opens_literal(t), F.lit(LITERAL))
            .otherwise(F.lit(OTHER)))


def replace_punctuation(text) -> Column:
    """Replace each ASCII punctuation character with one space.

    Nothing is trimmed, collapsed or lowercased; non-ASCII punctuation stays.
    """
    return F.regexp_replace(as_col(text), PUNCT_PATTERN, " ")


def last_segment(iri) -> Column:
    """Text after the last ``/``; the whole value if it has none."""
    return F.substring_index(as_col(iri), "/", -1)


def iri_label(iri) -> Column:
    """Readable name of an IRI: its last path segment, punctuation spaced."""
    return replace_punctuation(last_segment(iri))


def readable_value(value, kind) -> Column:
    """The ``pre`` form of an object value: IRIs become labels, literals lose
    punctuation. Other kinds have no value and stay NULL."""
    v, k = as_col(value), as_col(kind)
    return F.when(k == IRI, iri_label(v)).otherwise(replace_punctuation(v))


def utf16_length(text) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count two."""
    return F.octet_length(F.encode(as_col(text), "UTF-16BE")) / 2


def is_title_predicate(predicate, suffixes=("name", "label", "title")) -> Column:
    """True when the lowercased predicate ends with a title-like suffix."""
    low = F.lower(as_col(predicate))
    cond = None
    for s in suffixes:
        c = low.endswith(s)
        cond = c if cond is None else (cond | c)
    return cond


def namespace_of(iri) -> Column:
    """Namespace of an IRI: up to and including its last ``/`` or ``#``
    (whichever is later), else the part before the first ``:``."""
    v = as_col(iri)
    slash = F.length(v) - F.length(F.substring_index(v, "/", -1))
    hashp = F.length(v) - F.length(F.substring_index(v, "#", -1))
    cut = F.greatest(slash, hashp)
    return (F.when(F.locate("/", v) + F.locate("#", v) > 0, v.substr(F.lit(1), cut))
            .otherwise(F.substring_index(v, ":", 1)))


def language_tag(term) -> Column:
    """Lowercased language tag of a literal term, or NULL when untagged."""
    after = F.substring_index(as_col(term), '"', -1)
    return F.when(after.startswith("@"), F.lower(after.substr(F.lit(2), F.length(after))))


def datatype_iri(term) -> Column:
    """Datatype IRI of a typed literal term, without brackets, or NULL."""
    after = F.substring_index(as_col(term), '"', -1)
    return F.when(after.startswith("^^<"), after.substr(F.lit(4), F.length(after) - 4))


def is_blank_node(term) -> Column:
    return as_col(term).startswith("_:")
