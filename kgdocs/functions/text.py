"""Text analysis as array expressions: tokenize, stop-filter, clean, stem.

Every step maps an ``array<string>`` value to another with Spark's
higher-order functions (``transform`` / ``filter``), so analysis runs on the
executors next to the scan, with no explode, join or regroup. The fixed word
tables (stop words, lexicon) enter the plan as ``isin`` sets, which the
optimizer turns into hash-set lookups.

Analysis chain for one value:

1. split into word tokens (an approximation of Unicode UAX #29 word
   boundaries: letters and digits joined by mid-word punctuation, ideographs
   and hiragana one character each), keep tokens holding a letter or digit,
   drop tokens over 50 characters, lowercase one code point at a time;
2. drop stop words;
3. keep tokens of ``min_len`` to 50 characters, strip a final ``'s`` (with the
   apostrophe U+0027, U+2019 or U+FF07), keep tokens made only of printable
   ASCII;
4. stem ``[a-z]{3,}`` tokens with the lexicon;
5. delete every ``.`` and join the tokens with single spaces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TOKEN_LENGTH = 50

# Marks, joiners and soft hyphens belong to the character before them.
_REST = r"[\p{M}\p{Cf}&&[^\u200B]]*+"
# Katakana runs include the length mark, which no script claims for itself.
_KATAKANA = r"\p{IsKatakana}ーｰ〱-〵゛゜゠"
_SINGLE = r"\p{IsHan}\p{IsHiragana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# Letters that form words with their neighbours.
_LETTERS = (rf"[\p{{L}}&&[^{_SINGLE}{_KATAKANA}]]"
            rf"[\p{{L}}\p{{M}}\p{{Cf}}&&[^{_SINGLE}{_KATAKANA}\u200B]]*+")
_DIGITS = r"\p{Nd}[\p{Nd}\p{M}\p{Cf}&&[^\u200B]]*+"
# Characters that join two letters (MidLetter, MidNumLet, single quote) and two
# digits (MidNum, MidNumLet, single quote).
_MID_LETTER = rf"[.:'’＇·‘]{_REST}"
_MID_NUM = rf"[.,;'’＇‘]{_REST}"
TOKEN_PATTERN = (
    f"(?:{_LETTERS}(?:{_MID_LETTER}{_LETTERS})*+|{_DIGITS}(?:{_MID_NUM}{_DIGITS})*+"
    rf"|(?:\p{{Pc}}{_REST})++)++|(?:[{_KATAKANA}]{_REST})++|[{_SINGLE}]{_REST}")

# Characters whose per-code-point lowercase differs from Java's String.toLowerCase:
# dotted capital I and capital sigma.
_CASE_FROM = "İΣ"
_CASE_TO = "iσ"

POSSESSIVE_PATTERN = "['’＇]s$"
PRINTABLE_ASCII = r"^[\x20-\x7E]*$"
STEMMABLE = "^[a-z]{3,}$"


# Suffix rules tried in order on a word that is not in the lexicon:
# (suffix, replacement). The first result that is a headword is the stem.
SUFFIX_RULES = (
    ("ies", "y"),
    ("es", ""),
    ("s", ""),
    ("ed", ""),
    ("ed", "e"),
    ("ing", ""),
    ("ing", "e"),
)


@dataclass(frozen=True)
class Lexicon:
    """Word forms for stemming: headwords, and irregular forms with their root."""

    headwords: frozenset = field(default_factory=frozenset)
    irregular: dict = field(default_factory=dict)

    @property
    def empty(self) -> bool:
        return not self.headwords and not self.irregular


def _q(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(words) -> str:
    return ", ".join(_q(w) for w in words)


def stem_sql(t: str, lexicon: Lexicon) -> str:
    """SQL text for the stem of the lambda variable or column ``t``.

    The token itself leads the candidate list, so one membership test against
    the headwords covers both "is a headword" and "first headword candidate".
    """
    if lexicon.empty:
        return t
    parts = []
    if lexicon.irregular:
        keys = sorted(lexicon.irregular)
        pairs = ", ".join(f"{_q(k)}, {_q(lexicon.irregular[k])}" for k in keys)
        parts.append(f"WHEN {t} IN ({_in_list(keys)}) THEN element_at(map({pairs}), {t})")
    if lexicon.headwords:
        cands = [t] + [
            f"CASE WHEN endswith({t}, {_q(suf)}) THEN "
            f"concat(substr({t}, 1, length({t}) - {len(suf)}), {_q(rep)}) END"
            for suf, rep in SUFFIX_RULES]
        heads = _in_list(sorted(lexicon.headwords))
        parts.append(f"ELSE coalesce(get(filter(array({', '.join(cands)}), "
                     f"c -> c IN ({heads})), 0), {t})")
    else:
        parts.append(f"ELSE {t}")
    return (f"CASE WHEN {t} RLIKE {_q(STEMMABLE)} THEN (CASE {' '.join(parts)} END) "
            f"ELSE {t} END")


@dataclass(frozen=True)
class Analyzer:
    """The analysis chain with its word tables.

    Each method takes the name of a string column and returns one SQL expression,
    which Spark parses in a single call; the word tables become ``IN`` sets inside it.
    """

    stop_words: tuple = ()
    lexicon: Lexicon = field(default_factory=Lexicon)
    min_len: int = 1
    max_len: int = MAX_TOKEN_LENGTH
    stem: bool = True

    # --- SQL text of each step, over an input SQL expression ---------------
    def _tokens_sql(self, c: str) -> str:
        raw = (f"regexp_extract_all(translate({c}, {_q(_CASE_FROM)}, {_q(_CASE_TO)}), "
               f"{_q(TOKEN_PATTERN)}, 0)")
        kept = (f"filter({raw}, t -> t RLIKE {_q(r'[\p{L}\p{Nd}]')} "
                f"AND length(t) <= {self.max_len})")
        return f"transform({kept}, t -> lower(t))"

    def _no_stop_sql(self, c: str) -> str:
        toks = self._tokens_sql(c)
        if not self.stop_words:
            return toks
        return f"filter({toks}, t -> NOT t IN ({_in_list(sorted(set(self.stop_words)))}))"

    def _clean_sql(self, c: str) -> str:
        b = f"filter({self._no_stop_sql(c)}, t -> length(t) BETWEEN {self.min_len} AND {self.max_len})"
        s = f"transform({b}, t -> regexp_replace(t, {_q(POSSESSIVE_PATTERN)}, ''))"
        return f"filter({s}, t -> t RLIKE {_q(PRINTABLE_ASCII)})"

    def _stemmed_sql(self, c: str) -> str:
        toks = self._clean_sql(c)
        if not self.stem or self.lexicon.empty:
            return toks
        return f"transform({toks}, t -> {stem_sql('t', self.lexicon)})"

    def _analyze_sql(self, c: str) -> str:
        return f"array_join(transform({self._stemmed_sql(c)}, t -> replace(t, '.', '')), ' ')"

    @staticmethod
    def _name(text: str) -> str:
        return "`" + text.replace("`", "``") + "`"

    # --- public steps ---------------------------------------------------------
    def tokens(self, name: str) -> Column:
        """Lowercased word tokens, in order, with repeats."""
        return F.expr(self._tokens_sql(self._name(name)))

    def without_stop_words(self, name: str) -> Column:
        return F.expr(self._no_stop_sql(self._name(name)))

    def clean(self, name: str) -> Column:
        """Length bounds, then possessive stripping, then the printable-ASCII filter."""
        return F.expr(self._clean_sql(self._name(name)))

    def stemmed(self, name: str) -> Column:
        return F.expr(self._stemmed_sql(self._name(name)))

    def analyze(self, name: str) -> Column:
        """Analyzed text: stemmed tokens, dots deleted, joined by spaces."""
        return F.expr(self._analyze_sql(self._name(name)))

    def stem_column(self, name: str) -> Column:
        """The stem of a single-token column."""
        return F.expr(stem_sql(self._name(name), self.lexicon))


# The word tables belong to a language, not to a dump: they are the same for any
# amount of data, so they are read whole and become part of the plan.

def load_stop_words(df: DataFrame) -> tuple:
    """Stop words from a table with a ``word`` column."""
    return tuple(sorted({r.word for r in df.select("word").collect() if r.word is not None}))


def load_lexicon(df: DataFrame) -> Lexicon:
    """Lexicon from a ``(word, root)`` table; ``root`` is NULL for headwords."""
    rows = [r for r in df.select("word", "root").collect() if r.word is not None]
    return Lexicon(headwords=frozenset(r.word for r in rows if r.root is None),
                   irregular={r.word: r.root for r in rows if r.root is not None})
