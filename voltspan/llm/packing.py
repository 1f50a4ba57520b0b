"""Pack documents into token sequences of one length with little padding.

Every document becomes its token ids and one end id.  What fills whole sequences
is cut off first; the rest of each document is dealt at random into groups of
about a thousand, and each group is packed on its own by first-fit decreasing: a
tournament tree over the free room of all sequences finds the first one that a
rest fits into.  Sequences that stay too empty give back their contents, which
are laid end to end and cut where a sequence is full, so a group pads little more
than its last sequence, whatever the lengths are.

Defined results: a null text is an empty one and gives the end id alone; repeated
rows are packed as often as they occur; other columns are left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.session import materialize

LENGTH = 1024
END = 0
#: Documents packed together.
GROUP = 1024
#: Sequences with more free room than this share of their length are filled up by cutting.
MOST_FREE = 1 / 128

#: How byte-level vocabularies split a text into words before merging bytes.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

NAMES = ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32"]
PIECE = "start long, length long, doc_tokens long, ids array<int>, ids_crc32 long"


def _byte_level_encoding(path: str):
    """The vocabulary of a byte-level tokenizer file; its letters stand for bytes."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(map(letters.get, word)): i for word, i in tokenizer.get_vocab().items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def _piece_rows(keys: list, starts: list, totals: list, ids: list[np.ndarray]) -> list[pa.Array]:
    first = np.concatenate([[0], np.cumsum([len(part) for part in ids])])
    values = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
    return [*keys, pa.array(starts, pa.int64()), pa.array(np.diff(first)), pa.array(totals, pa.int64()),
            pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values)),
            pa.array([zlib.crc32(part.astype("<u4").tobytes()) for part in ids], pa.int64())]


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids, ids_crc32``: every document cut each ``length`` ids.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, at the same path on every machine.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _byte_level_encoding(tokenizer)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                rows, starts, totals, ids = [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end)
                    for start in range(0, len(tokens), length):
                        rows.append(row)
                        starts.append(start)
                        totals.append(len(tokens))
                        ids.append(tokens[start:start + length])
                yield pa.RecordBatch.from_arrays(_piece_rows([part.column(0).take(pa.array(rows))], starts, totals, ids), NAMES)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def first_fit(sizes: list[int], room: int) -> list[int]:
    """The sequence for each size in turn: the first with enough free room.

    Each node of the tree holds the largest free room below it.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * leaves)
    places = []
    for size in sizes:
        at = 1
        while at < leaves:
            at = 2 * at if free[2 * at] >= size else 2 * at + 1
        places.append(at - leaves)
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
    return places


def pack_group(sizes: np.ndarray, room: int) -> list[tuple[int, int, int, int, int]]:
    """(row, first id, past the last, sequence, offset) for the rests of one group."""
    order = np.argsort(-sizes, kind="stable")
    places = np.array(first_fit(sizes[order].tolist(), room), np.int64)
    used = np.bincount(places, sizes[order])
    full = used >= room * (1 - MOST_FREE)
    packed, offsets = [], [0] * len(used)
    loose = int(len(used)) * room  # where the contents of sequences that are too empty continue
    for row, place in sorted(zip(order.tolist(), places.tolist()), key=lambda x: x[1]):
        size = int(sizes[row])
        if full[place]:
            packed.append((row, 0, size, place, offsets[place]))
            offsets[place] += size
            continue
        done = 0
        while done < size:
            step = min(size - done, room - loose % room)
            packed.append((row, done, done + step, loose // room, loose % room))
            done, loose = done + step, loose + step
    return packed


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids, ids_crc32, sequence_id, offset``, one row for each piece.

    ``start`` counts the document's ids before the piece; ``offset`` is its place in the sequence.
    """
    pieces = materialize(docs.sparkSession, token_pieces(docs, tokenizer, length, end), "token-pieces")
    rests = pieces.where(F.col("length") < length)
    groups = -(-rests.count() // GROUP) or 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table["ids"].combine_chunks()
        values, first = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        packed = pack_group(np.diff(first), length)
        rows = np.array([p[0] for p in packed])
        starts = table["start"].to_numpy()[rows] + [p[1] for p in packed]
        ids = [values[first[row] + lo:first[row] + hi] for row, lo, hi, _, _ in packed]
        columns = _piece_rows([table["doc_id"].combine_chunks().take(pa.array(rows))], starts.tolist(),
                              table["doc_tokens"].to_numpy()[rows].tolist(), ids)
        group = table["group"][0].as_py()
        sequence = [((group << 32) + p[3]) * 2 + 1 for p in packed]
        return pa.Table.from_arrays([*columns, pa.array(sequence, pa.int64()), pa.array([p[4] for p in packed], pa.int64())],
                                    [*NAMES, "sequence_id", "offset"])

    schema = f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, {PIECE}, sequence_id long, offset long"
    # Row numbers of the written table are dealt out, so that no value of a column can crowd a group.
    packed = rests.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))).groupBy(
        "group").applyInArrow(pack, schema)
    whole = pieces.where(F.col("length") == length).withColumns(
        {"sequence_id": F.monotonically_increasing_id() * 2, "offset": F.lit(0).cast("long")})
    return whole.unionByName(packed)


def padded_sequences(packed: DataFrame, length: int = LENGTH, pad: int = END) -> DataFrame:
    """``sequence_id, ids, n_padding``: the sequences that a model reads.

    They are padded to ``length`` unless what they hold is already a power of two long.
    """
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda piece: piece["ids"]))
    rows = packed.groupBy("sequence_id").agg(ids.alias("ids"))
    size = F.size("ids")
    padding = F.when(size.bitwiseAND(size - 1) == 0, 0).otherwise(length - size)
    return rows.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(pad), padding)).alias("ids"),
                       padding.cast("long").alias("n_padding"))


__all__ = ["first_fit", "pack_documents", "pack_group", "padded_sequences", "token_pieces"]
