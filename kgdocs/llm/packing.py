"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized and closed with an end id; longer ones are cut into
full-length pieces. Pieces are dealt into blocks of bounded size and each block
runs best-fit decreasing. A lower bound from dual feasible functions certifies
the number of sequences a block used. Blocks above their bound keep the full
sequences and exchange the pieces of the others: these are dealt anew and packed
again, until every block is certified or an exchange saves nothing.

A null text is an empty document: its only token is the end id. Equal rows are
packed separately. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgdocs.config import ensure_checkpoint_dir
from kgdocs.llm.common import slices, text_bytes

CAPACITY = 2048
END_ID = 0
BLOCK_ROWS = 50_000
#: Words whose ids a worker keeps; beyond it the store starts afresh.
KEPT_WORDS = 400_000


def _core(word: bytes) -> bytes:
    """A word without the full stop or comma that follows its last letter."""
    return word[:-1] if word[-1:] in (b".", b",") and word[-2:-1].isalpha() else word


@functools.cache  # a worker keeps it, and the words it knows, from task to task
def word_encoder(tokenizer_file: str):
    """Function from a list of texts (bytes) to their token ids (little-endian uint32 bytes).

    The tokenizer must drop white space and the case of letters, and never join
    words or letters and signs. Then a text's ids are those of its words in order,
    and each word is encoded once, whatever its case and the stop behind it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    known: dict[bytes, bytes] = {}  # words in the order in which they were learned

    def learn(words: list[bytes]) -> None:
        for start in range(0, len(words), 50_000):
            some = words[start:start + 50_000]
            found = tokenizer.encode_batch([w.decode("utf-8", "replace") for w in some],
                                           add_special_tokens=False)
            known.update((w, b"".join(i.to_bytes(4, "little") for i in e.ids))
                         for w, e in zip(some, found))

    def encode(texts: list[bytes]) -> list[bytes]:
        if len(known) > KEPT_WORDS:
            # Frequent words come early, so the first half stays.
            kept = dict(islice(known.items(), KEPT_WORDS // 2))
            known.clear()
            known.update(kept)
        # Special tokens such as <|endoftext|> are the one place where case counts.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        new = {w for ws in words for w in ws}.difference(known)
        learn([*{b".", b",", *map(_core, new)}.difference(known)])
        known.update((w, known[_core(w)] + known[w[-1:]]) for w in new if w not in known)
        return [b"".join(map(known.__getitem__, ws)) for ws in words]

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pieces ``(doc_id, piece, start, length, ids_crc32)`` of at most ``capacity``
    tokens, from ``doc_id`` and ``text``; ``with_ids`` adds the ids as an array."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        for batch in slices(batches):
            rows, piece, ids = [], [], []
            for i, b in enumerate(encode(text_bytes(batch.column("text")))):
                b += end
                for k in range(0, len(b), width):
                    rows.append(i)
                    piece.append(k // width)
                    ids.append(b[k:k + width])
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                       pa.array(piece, pa.int32()),
                       pa.array([p * capacity for p in piece], pa.int64()),
                       pa.array([len(b) // 4 for b in ids], pa.int64()),
                       pa.array([zlib.crc32(b) for b in ids], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                offsets = [0]
                for b in ids:
                    offsets.append(offsets[-1] + len(b) // 4)
                flat = pa.Array.from_buffers(pa.int32(), offsets[-1],
                                             [None, pa.py_buffer(b"".join(ids))])
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)


def least_bins(lengths: list[int], capacity: int) -> int:
    """A number of bins that no packing can go below.

    The dual feasible function with threshold ``a`` counts an item over
    ``capacity - a`` as a full bin, one under ``a`` as nothing and others as
    they are; the bound is the best over all thresholds (``a = 0``: total size).
    """
    count = [0] * (capacity + 1)
    for n in lengths:
        count[n] += 1
    large, middle = 0, sum(n * c for n, c in enumerate(count))
    best = -(-middle // capacity)
    for a in range(1, capacity // 2 + 1):
        middle -= (a - 1) * count[a - 1] + (capacity - a + 1) * count[capacity - a + 1]
        large += count[capacity - a + 1]
        best = max(best, large + -(-middle // capacity))
    return best


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best-fit over ``lengths`` in the given order: bin and offset of each, and each bin's fill."""
    bins, offsets, fill = [], [], []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by what still fits
    present = 0  # bit r is set while free[r] has a bin
    for n in lengths:
        fits = present >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = free[room].pop()
            if not free[room]:
                present &= ~(1 << room)
        else:
            room, b = capacity, len(fill)
            fill.append(0)
        bins.append(b)
        offsets.append(fill[b])
        fill[b] += n
        free[room - n].append(b)
        present |= 1 << (room - n)
    return bins, offsets, fill


def pack(pieces: DataFrame, capacity: int = CAPACITY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(doc_id, piece, length, ...)``.

    Sequences are filled without gaps from offset 0. No length may exceed
    ``capacity``. A task holds the pieces of one block, about ``block_rows``.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    columns = pieces.columns
    still = pieces.withColumn("_tie", F.xxhash64(*columns)).checkpoint()
    done, before, turn = [], None, 0
    while rows := still.count():
        blocks = -(-rows // block_rows)
        number = turn << 54

        def run(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["length", "_tie"], ascending=[False, True], kind="stable")
            lengths = block["length"].tolist()
            bins, offsets, fill = best_fit(lengths, capacity)
            certified = len(fill) == least_bins(lengths, capacity)
            first = number | (int(block["_block"].iloc[0]) << 30)
            return block.assign(sequence_id=[first | b for b in bins], offset=offsets,
                                _sure=[certified or fill[b] == capacity for b in bins])

        # The turn is part of the hash, so an exchange deals the pieces out differently.
        dealt = still.withColumn("_block", F.pmod(F.xxhash64(F.lit(turn), "_tie"), F.lit(blocks)))
        schema = (T.StructType(dealt.schema.fields[:]).add("sequence_id", "long")
                  .add("offset", "long").add("_sure", "boolean"))
        packed = dealt.groupBy("_block").applyInPandas(run, schema).checkpoint()
        open_bins = packed.where(~F.col("_sure") & (F.col("offset") == 0)).count()
        if blocks == 1 or not open_bins or (before is not None and open_bins >= before):
            done.append(packed)
            break
        done.append(packed.where("_sure"))
        still = packed.where(~F.col("_sure")).select(*columns, "_tie")
        before, turn = open_bins, turn + 1
    if not done:
        return still.select(*columns, F.lit(0).cast("long").alias("sequence_id"),
                            F.lit(0).cast("long").alias("offset"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*columns, "sequence_id", "offset")
