"""Remove lines that repeat an earlier line, exactly or with a few words edited.

Lines are compared as sequences of words. An exact repeat has the same words. A
near repeat is a few edits away, each a word replaced, added or left out: one
edit from ``MIN_WORDS`` words on, and from 35 words on one less than the dozens
in the number of words + 1 of the shorter line.

One edit is found by a deletion-neighbourhood join: a line gives a hashed key for itself and for
every variant with one word deleted, lines with equal keys meet, their words
are compared, and all but the earliest go. "Earliest" is the least ``doc_id``,
then the least line number; a line is removed whenever any earlier line is
equal or near, whether or not that one stays.

An edit leaves the first or the last half of a line alone, so only lines that
share such a half with another line write out their variants.

For lines from ``LONG`` words on, which may be several edits apart, the variants
would be too many. They are cut into parts before each word of up to three characters.
An edit changes at most two parts of a line. So if all lines order their parts alike,
two lines at most ``k`` edits apart have one in common among the first ``2 * k + 1`` of
each, if one of them has so many. These parts are the keys. Lines with fewer parts also
have keys from their runs of ``RUN`` words, of which an edit changes at most ``RUN``.
Longer parts come first, as fewer lines share them, but those found in very many lines
come last, so that lines which share only an opening or a notice do not meet. Lines that
meet also need similar parity bits: each word flips one of 64 bits, so an edit changes
two at most.
What is left is compared by its words, read once from the documents: a line with
the earliest line under each of its keys, then with others that come before the
best one found.

Everything is DataFrame work. For one edit, a group of equal keys is reduced to
its earliest line by partial aggregation and never expanded into pairs.

Defined cases: lines without words are kept; lines under ``MIN_WORDS`` words
count as repeats only if equal; a null text has no lines; null ids come first;
rows that share an id and hold the same line in the same place are one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgdocs.config import ensure_checkpoint_dir, stored

MIN_WORDS = 5
#: Long lines may differ in one edit less than they have such parts.
WORDS_AN_EDIT = 12
#: Lines from this many words on may be two edits apart.
LONG = 3 * WORDS_AN_EDIT - 1
RUN = 4
#: One document in so many is read to learn which runs are common. This moves work
#: from common keys to rare ones and never changes a result.
SAMPLED = 32
COMMON_RUNS = 5000

_SPACE = r"[\x20\x09-\x0D]+"
#: Sums of hashes are kept below this prime, so they never overflow.
_PRIME = (1 << 61) - 1


def _clean(line: Column) -> Column:
    """The words of a line joined by single spaces. Most lines are so already."""
    odd = line.contains("  ")
    for space in "\t\x0b\x0c\r":
        odd = odd | line.contains(space)
    return F.when(odd, F.trim(F.regexp_replace(line, _SPACE, " "))).otherwise(F.trim(line))


def _lines(docs: DataFrame) -> DataFrame:
    """``(at, a, b, line)`` for every line with a word: its place (``doc_id``,
    ``line_no``), a 128-bit hash in two longs and its cleaned text."""
    rows = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.ltrim("line", F.lit(" \t\x0b\x0c\r")) != ""))
    return (rows.select(F.struct("doc_id", "line_no").alias("at"), _clean(F.col("line")).alias("line"))
            .select("at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(7), "line").alias("b"), "line"))


def _digest() -> Column:
    """Of a long line: ``parts``, a number for each part, the less the longer it is; ``runs``,
    the hashes of its runs of ``RUN`` words if it has too few parts, else none; and
    ``parity``, 64 bits of which each word flips one."""
    parts = F.expr(f"""transform(split(line, ' (?![^ ]{{4}})'), p ->
        shiftrightunsigned(xxhash64(p), 8) - {1 << 56}L * least(octet_length(p), 63))""")
    run = ", ".join(["h", *[f"get(words, i + {k})" for k in range(1, RUN)]])
    runs = F.expr(f"""transform(array(transform(split(line, ' '), w -> xxhash64(w))), words ->
        slice(transform(words, (h, i) -> shiftrightunsigned(xxhash64({run}), 2)), 1, size(words) - {RUN - 1}))[0]""")
    few = lambda p: F.size(p) <= 2 * _edits(F.col("words"), F.col("words"))
    # Shifts count modulo 64.
    parity = F.expr("aggregate(split(line, ' '), 0L, (bits, w) -> bits ^ shiftleft(1L, hash(w)))")
    return _with(parts, lambda p: F.struct(
        p.alias("parts"), F.when(few(p), runs).otherwise(F.array().cast("array<bigint>")).alias("runs"),
        parity.alias("parity")))


def _common_runs(docs: DataFrame) -> list[int]:
    """Parts and runs that many different long lines of a sample hold, the commonest first."""
    some = (_lines(docs.where(F.xxhash64("doc_id") % SAMPLED == 0)).withColumn("words", _n_words())
            .where(F.col("words") >= LONG).select("line", "words").distinct().select(_digest().alias("digest")))
    found = (some.select(F.explode(F.array_distinct(F.concat("digest.parts", "digest.runs"))).alias("run"))
             .groupBy("run").count().where("count >= 8").orderBy(F.desc("count"), "run").limit(COMMON_RUNS))
    return [r.run for r in found.collect()]


def _n_words() -> Column:
    return F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """``(a, b, at, n, size, keys, parity, h0 .. h3)``: each different line, its earliest place,
    how often it is there, its number of words, the keys and parity bits of a long line, and
    the hashes of a shorter one's halves (null below ``MIN_WORDS`` words).

    A half is as many words, from either end, as the largest power of two that fits
    in twice; h2 and h3 take half as many where the number of words is a power of
    two, which is what a line with one word less has.
    """
    lines = (_lines(docs).withColumn("words", _n_words())
             .withColumn("digest", F.when(F.col("words") >= LONG, _digest())))
    halved = F.col("words").between(MIN_WORDS, LONG)
    size = F.expr("shiftleft(1, length(bin(words)) - 2)")
    run = lambda h, k: F.xxhash64(F.lit(k), h, F.call_function("substring_index", F.col("line"), F.lit(" "), h))
    small = halved & (F.col("words").bitwiseAND(F.col("words") - 1) == 0)
    halves = [F.when(halved, run(size, 0)), F.when(halved, run(-size, 1)),
              F.when(small, run(F.shiftright(size, 1), 0)), F.when(small, run(-F.shiftright(size, 1), 1))]
    common = ", ".join(map(str, _common_runs(docs))) or "null"
    ranked = lambda name: F.expr(f"transform(digest.{name}, r -> if(r in ({common}), r + {1 << 62}L, r))")
    first = lambda name, changed: F.slice(F.sort_array(ranked(name)), F.lit(1), F.greatest(
        F.lit(0), changed * _edits(F.col("words"), F.col("words")) + 1))
    keys = F.array_distinct(F.concat(first("parts", 2), first("runs", RUN)))
    found = lines.select("a", "b", "at", "words", keys.alias("keys"), "digest.parity",
                         *[h.alias(f"h{k}") for k, h in enumerate(halves)])
    return found.groupBy("a", "b").agg(
        F.min("at").alias("at"), F.count(F.lit(1)).alias("n"), F.min("words").alias("size"),
        F.any_value("keys").alias("keys"), F.min("parity").alias("parity"),
        *[F.min(f"h{k}").alias(f"h{k}") for k in range(4)])


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running_sums(values: Column) -> Column:
    """Running sums of an array of longs, modulo the prime.

    Appending to an array copies it, so sums run over chunks of about the
    square root of the length, then over the chunks' totals.
    """
    def add(s: Column, v: Column) -> Column:
        return (s + v) % _PRIME

    def sums(items: Column, start: Column) -> Column:
        none = F.array().cast("array<bigint>")
        return F.aggregate(items, F.struct(start.alias("s"), none.alias("all")),
                           lambda acc, v: F.struct(add(acc["s"], v).alias("s"), F.array_append(
                               acc["all"], add(acc["s"], v)).alias("all")), lambda acc: acc["all"])

    def chunks(items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(items), size), lambda k: F.slice(items, k, size))

    zero = F.lit(0).cast("bigint")
    totals = lambda parts: F.transform(parts, lambda c: F.aggregate(c, zero, add))
    return _with(values, lambda items: _with(chunks(items), lambda parts: _with(
        F.concat(F.array(zero), sums(totals(parts), zero)),
        lambda starts: F.flatten(F.transform(parts, lambda c, k: sums(c, F.get(starts, k)))))))


def _variants(lines: DataFrame) -> DataFrame:
    """``(a, key, gap)``: the key of each line (gap 0) and of the line without its
    word number ``gap``, for every word. Equal keys mean equal words left.

    A key adds up hashes of each word with its place. Words behind the gap count
    with the place before theirs, so two running sums give all keys at once.
    """
    placed = lambda shift: _running_sums(F.transform(
        "words", lambda w, i: F.pmod(F.xxhash64(i - shift, w), F.lit(_PRIME))))
    keys = _with(placed(0), lambda here: _with(placed(1), lambda moved: F.concat(
        F.array(F.element_at(here, -1)), F.transform(moved, lambda m, i: F.pmod(
            F.when(i > 0, F.get(here, i - 1)).otherwise(F.lit(0)) + F.element_at(moved, -1) - m,
            F.lit(_PRIME))))))
    return lines.select("a", F.posexplode(keys).alias("gap", "key"))


def _fetched(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``(at, a, b, words)`` of the lines ``(a, at)``, read from their documents."""
    wanted = (places.groupBy(F.col("at.doc_id").alias("_id"))
              .agg(F.collect_set("at.line_no").alias("_lines"), F.collect_set("a").alias("_a")))
    text = docs.select("doc_id", "text")
    some = text.join(wanted, text["doc_id"].eqNullSafe(wanted["_id"]))
    some = some.select("doc_id", "_a", F.explode(_with(F.split("text", "\n"), lambda parts: F.transform(
        "_lines", lambda i: F.struct(i.alias("line_no"), F.get(parts, i).alias("line"))))).alias("l"))
    return stored(
        some.select(F.struct("doc_id", "l.line_no").alias("at"), "_a", _clean(F.col("l.line")).alias("line"))
        .select("at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(7), "line").alias("b"),
                F.split("line", " ").alias("words"), "_a")
        .where(F.array_contains("_a", F.col("a"))).drop("_a"))


def _edits(size: Column, other: Column) -> Column:
    """How many edits two long lines may be apart."""
    return F.floor((F.least(size, other) + 1) / WORDS_AN_EDIT).cast("int") - 1


def _may_be_near(x: str, y: str) -> Column:
    """Whether the sizes and parity bits of two lines allow that they are near."""
    size, other = F.col(f"{x}.size"), F.col(f"{y}.size")
    return ((F.abs(size - other) <= _edits(size, other))
            & (F.bit_count(F.col(f"{x}.parity").bitwiseXOR(F.col(f"{y}.parity"))) <= 2 * _edits(size, other)))


def _meetings(distinct: DataFrame) -> DataFrame:
    """``(key, l, first)``: long lines that may be near another one under the same key,
    and the earliest of them."""
    long_lines = distinct.where("keys is not null")
    order = Window.partitionBy("key").orderBy("a")
    shared = stored(long_lines.select("a", F.explode("keys").alias("key"))
                    .select("key", "a", F.lag("a").over(order).alias("last"), F.lead("a").over(order).alias("next"))
                    .where("last is not null or next is not null").select("key", "a"))
    rows = stored(shared.join(long_lines.select("a", F.struct("at", "a", "size", "parity").alias("l")), "a")
                  .select("key", "l"))
    other = rows.select(F.col("key").alias("k"), F.col("l").alias("o"))
    some = rows.join(other, (F.col("key") == F.col("k")) & (F.col("l.a") != F.col("o.a")) & _may_be_near("l", "o"),
                     "left_semi")
    return stored(some.withColumn("first", F.first("l").over(Window.partitionBy("key").orderBy("l"))))


def _near_long_lines(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """``(a, b, near)``: long lines with an earlier line a few edits away, and where that is."""
    # Each word as one character beyond U+FFFF, made of 20 bits of its hash. Equal bits can
    # only hide an edit, so two codes from different bits have to agree.
    code = lambda bits: F.decode(F.unhex(F.array_join(F.transform("hashes", lambda h: F.hex(
        bits(h).bitwiseAND(F.lit(0x03FF03FF)).bitwiseOR(F.lit(0xD800DC00)))), "")), "UTF-16BE")
    hashed = lines.where(F.size("words") >= LONG).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    codes = stored(hashed.select(
        "a", "b", "at", F.size("words").alias("size"), code(lambda h: h).alias("c1"),
        code(lambda h: F.shiftrightunsigned(h, 32)).alias("c2")))

    def near(pairs: DataFrame) -> DataFrame:
        """``(a, near)`` from pairs of lines ``(x, y)``, x being the earlier one."""
        side = lambda name: codes.select(F.col("a").alias(name), F.struct("at", "size", "c1", "c2").alias(f"{name}_"))
        most = _edits(F.col("x_.size"), F.col("y_.size"))
        # -1 where there are more edits than that.
        apart = lambda c: F.call_function("levenshtein", F.col(f"x_.{c}"), F.col(f"y_.{c}"), most)
        return (pairs.distinct().join(side("x"), "x").join(side("y"), "y")
                .where((apart("c1") >= 0) & (apart("c2") >= 0))
                .groupBy(F.col("y").alias("a")).agg(F.min("x_.at").alias("near")))

    known = near(rows.where((F.col("first.at") < F.col("l.at")) & _may_be_near("first", "l"))
                 .select(F.col("first.a").alias("x"), F.col("l.a").alias("y"))).checkpoint()
    # Only keys with a line before the best one found can lead to a better one.
    still_open = (rows.join(known.withColumnRenamed("a", "y"), F.col("l.a") == F.col("y"), "left")
                  .where("first.at < l.at and (near is null or first.at < near)").select("key", "l", "near"))
    others = (rows.where("first.a != l.a").select("key", F.col("l").alias("e")).join(still_open, "key")
              .where((F.col("e.at") < F.col("l.at")) & _may_be_near("e", "l") & (F.col("near").isNull() | (F.col("e.at") < F.col("near"))))
              .select(F.col("e.a").alias("x"), F.col("l.a").alias("y")))
    found = known.unionByName(near(others)).groupBy("a").agg(F.min("near").alias("near"))
    return found.join(codes.select("a", "b"), "a").select("a", "b", "near")


def _half_sharers(distinct: DataFrame) -> DataFrame:
    """``(a, at)`` of the shorter lines that have a half in common with another line."""
    half = F.explode(F.array_compact(F.array("h0", "h1", "h2", "h3"))).alias("half")
    shared = distinct.select(half).groupBy("half").count().where("count > 1").select("half")
    return distinct.select("a", "at", half).join(shared, "half", "left_semi").select("a", "at")


def _near_lines(lines: DataFrame) -> DataFrame:
    """``(a, b, near)``: lines with an earlier line one word away, and where that is."""
    lines = lines.where(F.size("words") <= LONG)
    variants = _variants(lines)
    met = variants.groupBy("key").count().where("count > 1").select("key")
    # The words that a variant leaves, as a digest: equal keys alone prove nothing.
    left = F.when(F.col("gap") == 0, F.col("words")).otherwise(F.concat(
        F.slice("words", 1, F.greatest(F.col("gap") - 1, F.lit(0))),
        F.slice("words", F.col("gap") + 1, F.size("words"))))
    rows = (variants.join(met, "key", "left_semi").join(lines, "a")
            .select("a", "b", "at", "gap", F.unhex(F.md5(F.array_join(left, " "))).alias("key")).checkpoint())
    # The earliest line with the same words left: with the same gap (a word
    # replaced), or whole where this one has a gap and the other way round.
    earliest = F.min(F.struct("at", "a")).alias("other")
    replaced = rows.where("gap > 0").groupBy("key", "gap").agg(earliest)
    whole = rows.where("gap = 0").groupBy("key").agg(earliest)
    shorter = rows.where("gap > 0").groupBy("key").agg(earliest)
    pairs = (rows.join(replaced, ["key", "gap"]).select("a", "b", "at", "other")
             .unionByName(rows.where("gap > 0").join(whole, "key").select("a", "b", "at", "other"))
             .unionByName(rows.where("gap = 0").join(shorter, "key").select("a", "b", "at", "other"))
             .where("other.at < at"))
    return pairs.groupBy("a", "b").agg(F.min("other.at").alias("near"))


def _repeats(docs: DataFrame) -> DataFrame:
    """``(at, by, exact, a)``: lines to remove, the earliest line each repeats, its hash."""
    ensure_checkpoint_dir(docs.sparkSession)
    distinct = stored(_distinct_lines(docs))
    equal = distinct.where("n > 1").select("a", "b", F.col("at").alias("first"))
    meetings = _meetings(distinct)
    lines = _fetched(docs, _half_sharers(distinct).unionByName(meetings.select("l.a", "l.at")))
    near = (_near_lines(lines).unionByName(_near_long_lines(lines, meetings))
            .groupBy("a", "b").agg(F.min("near").alias("near")))
    known = equal.join(near, ["a", "b"], "full").checkpoint()
    lines = _lines(docs).drop("line")
    by = F.least(F.coalesce("first", "near"), F.coalesce("near", "first"))
    return (lines.join(known, ["a", "b"]).withColumn("by", by).where("by < at")
            .select("at", "by", F.coalesce(F.col("by") == F.col("first"), F.lit(False)).alias("exact"), "a"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove: ``(doc_id, line_no, first_doc_id, first_line_no, exact)``.

    ``line_no`` counts from 0 over the parts between ``\\n``. ``first_*`` is the
    earliest line that makes this one a repeat; ``exact`` says if it is equal.
    """
    return _repeats(docs).select("at.doc_id", "at.line_no", F.col("by.doc_id").alias("first_doc_id"),
                                 F.col("by.line_no").alias("first_line_no"), "exact")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines, other columns unchanged.

    ``n_chars``, if there, follows the text. Documents that lose all their words
    go; those that had none to begin with stay.
    """
    gone = (_repeats(docs).groupBy(F.col("at.doc_id").alias("_id"))
            .agg(F.collect_set("at.line_no").alias("_gone"),
                 F.collect_set(F.struct("at.line_no", "a")).alias("_lines")))
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    joined = row.join(gone, F.col("doc.doc_id").eqNullSafe(F.col("_id")), "left")
    rest = F.array_join(F.filter(F.split("doc.text", "\n"),
                                 lambda x, i: ~(F.array_contains("_gone", i) & _is_gone(x, i))), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("doc.text")).otherwise(rest)
    joined = joined.withColumn("_text", text).where(
        F.col("_gone").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    swap = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        swap["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return joined.select(*[swap.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def _is_gone(line: Column, line_no: Column) -> Column:
    """Whether this very line is to go, where documents share an id."""
    return F.array_contains("_lines", F.struct(line_no.alias("line_no"), F.xxhash64(_clean(line)).alias("a")))
