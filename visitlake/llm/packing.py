"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt into groups that are packed independently by best-fit
decreasing. For each group, dual feasible functions give a number of sequences
that no packing can go below. A group that reaches it is proven best and done.
The others exchange documents and are packed again, as long as that saves
sequences; sequences that are less than half full, at most one from each
group, join them so that they do not add up over many groups.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitlake.session import job, stored
from visitlake.sources.tables import read_table


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell printable Latin-1 bytes as themselves and the others as the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + k) for k, b in enumerate(others)}


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of text without a space or newline inside; grows by what is asked for.

    For vocabularies whose tokens never span white space. Plain words go
    straight to the merge model, everything else through the whole tokenizer.
    """

    LETTERS = _byte_letters()

    def __init__(self, path: str, most: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.most = self.tokenizer.model, most
        self.marks = {m: self._whole(m) for m in ",."}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word[:-1] if word[-1:] in self.marks else word
        lower = "".join(map(str.lower, core))
        if lower.isalpha() and core.isalpha() and unicodedata.is_normalized("NFC", core):
            spelled = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.LETTERS)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
            ids += self.marks[word[-1]] if core != word else b""
        else:
            ids = self._whole(word)
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.cache
def word_ids(path: str) -> WordIds:
    """The vocabulary's word table of this worker process, kept between its tasks."""
    return WordIds(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids) of every document: its token ids and ``end_id``, cut only beyond ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers. A missing or empty
    text is the end token alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, starts, pieces = [], [], []
                for k, text in enumerate(part.column(1)):
                    ids = ids_of.of(text.as_py()) + end
                    for start in range(0, len(ids), 4 * capacity):
                        rows.append(k)
                        starts.append(start // 4)
                        pieces.append(ids[start : start + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array([s // capacity for s in starts], pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(p) // 4 for p in pieces], pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(per_batch, f"id {kind}, piece int, start bigint, length bigint, ids binary")
    return found.withColumnRenamed("id", id_col)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of the lengths (1 to capacity) can go below.

    The largest of the bounds given by two families of dual feasible functions:
    one rounds lengths above ``capacity - a`` up and drops those below ``a``;
    the other rounds to multiples of ``capacity / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * size)
    a = np.arange(1, capacity // 2 + 1)
    rest = volume[capacity - a] - volume[a - 1]
    best = max(-(-int(volume[-1]) // capacity), int((number[-1] - number[capacity - a] - (-rest // capacity)).max()))
    for k in range(1, 40):
        scaled = (k + 1) * size
        worth = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int((counts * worth).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and how full each bin is.

    Takes the longest first and puts it where it leaves the least room.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, []  # bit r of rooms: some bin has room r
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(used)
            used.append(0)
        bins[k], offsets[k] = at, used[at]
        used[at] += length
        with_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins, offsets, np.array(used, np.int64)


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length", group_rows: int = 100_000) -> DataFrame:
    """Add sequence_id and offset to every row so that the lengths of a sequence sum to at most ``capacity``.

    Offsets of a sequence have no gaps. Lengths must lie between 1 and
    ``capacity``. Columns of these names are replaced; an empty table gives an
    empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    schema = pieces.withColumns(
        {c: F.lit(0).cast(t) for c, t in (("sequence_id", "bigint"), ("offset", "bigint"), ("_open", "boolean"), ("_short", "boolean"))}
    ).schema

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows[length_col].to_numpy(np.int64)
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        rows = rows.drop(columns="_group")
        rows["sequence_id"], rows["offset"] = (key[0] << 32) + bins, offsets
        rows["_open"] = len(used) > least_bins(lengths, capacity)
        rows["_short"] = 2 * used[bins] < capacity
        return rows

    done, waiting, first, before = None, pieces, 0, None
    while True:
        number = waiting.count()
        groups = max(1, -(-number // group_rows))
        dealt = waiting.withColumn("_group", first + F.pmod(F.xxhash64(F.lit(first), *columns), F.lit(groups)))
        packed = stored(dealt.groupBy("_group").applyInPandas(pack_group, schema), "packed")
        sequences = packed.select("sequence_id").distinct().count()
        if before is not None and sequences >= before[0]:  # the exchange saved nothing
            final = before[1]
            break
        again = F.col("_open") | F.col("_short")
        left = packed.where(again)
        if groups == 1 or left.isEmpty():
            final = packed
            break
        settled = packed.where(~again)
        done = settled if done is None else done.unionByName(settled)
        before = (left.select("sequence_id").distinct().count(), left)
        waiting, first = left.select(*columns), first + groups
    whole = final if done is None else done.unionByName(final)
    return whole.drop("_open", "_short")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"), capacity)


@job
def packed_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)
