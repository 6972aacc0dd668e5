"""Pack tokenised documents into training sequences of bounded length, in their stored order.

Each partition is packed on its own, as a stream. Dynamic programming over the possible cuts chooses
where sequences end: the cost is padding, plus a penalty for a cut inside a document, smaller at a
sentence's end than within a sentence. Padding is linear in the length of a sequence, so the best
previous cut is the minimum of a sliding window, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.text_arrays import span_hashes, text_blocks
from sluice.session import ship_package
from sluice.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# The vocabulary's own rule for splitting a text before merges: contractions, words, numbers, other signs, white space.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SENTENCE_ENDS = (b".", b"!", b"?", b"\n", "。".encode(), "！".encode(), "？".encode())
SENTENCE_CUT, INNER_CUT = 2, 16  # penalties, in tokens of padding
INNER_STEP = 64  # a stretch without a sentence end may be cut every so many tokens
BLOCK_TOKENS = 1 << 19
DOCUMENT_END = 0  # the id after each document


@cache
def _encoding(folder: str):
    """The tokenizer and, by id, whether a token ends a sentence and its number of bytes."""
    import tiktoken
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ends = np.zeros(len(ranks) + 1, bool)
    ends[[rank for token, rank in ranks.items() if token.endswith(SENTENCE_ENDS)]] = True
    special = {END_OF_TEXT: len(ranks)}
    sizes = np.zeros(len(ranks) + 1, np.int64)
    sizes[[*ranks.values(), len(ranks)]] = [*map(len, ranks), len(END_OF_TEXT)]
    return tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), ends, sizes


_ASCII, _LEAD, _TAIL, _GAP = 1, 2, 4, 8


@cache
def _byte_kinds() -> np.ndarray:
    """Per byte: a sign other than white space, the first byte of a two-byte letter, a later byte, a space or line break."""
    kinds = np.zeros(256, np.uint8)
    kinds[:0x80], kinds[0x09:0x0E], kinds[0xC3:0xE0], kinds[0x80:0xC0] = _ASCII, 0, _LEAD, _TAIL
    kinds[[0x20, 0x0A]] = _GAP
    return kinds


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of segments that can be tokenised apart, and which of them stand for themselves anywhere.

    A segment starts at each text and at each single space or line break between other signs; the
    vocabulary's splitting rule always splits there. One that starts so and doesn't end in white
    space gives the same ids whatever stands around it. Where a byte alone can't tell that a sign
    isn't white space, the segment goes on.
    """
    kinds = np.concatenate((np.zeros(2, np.uint8), _byte_kinds()[data], np.zeros(1, np.uint8)))
    plain_end = (kinds[1:-1] == _ASCII) | (kinds[1:-1] == _TAIL) & (kinds[:-2] == _LEAD)  # of what is before a byte
    gap = (kinds[2:-1] == _GAP) & plain_end[:-1] & ((kinds[3:] & (_ASCII | _LEAD)) > 0)
    own = offsets[:-1][np.diff(offsets) > 0]
    gap[own] = True
    starts = np.flatnonzero(gap)
    movable = plain_end[np.append(starts[1:], len(data))]
    movable[np.searchsorted(starts, own)] = False
    return starts, movable


def token_ids(texts: pa.Array, folder: str) -> Iterator[np.ndarray]:
    """Each text's ids, followed by the id that ends a document. Null counts as empty.

    Most words occur often, so each distinct segment of a block is tokenised once.
    """
    encoding, _, token_bytes = _encoding(folder)
    for _, data, offsets in text_blocks(texts, 1 << 22):
        if not len(data):
            yield from (np.array([DOCUMENT_END], np.uint32) for _ in offsets[1:])
            continue
        starts, movable = _segments(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        hashes[~movable] = np.flatnonzero(~movable)  # each its own
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        common = first[movable[first]]
        raw, begin, stop = data.tobytes(), starts.tolist(), ends.tolist()
        ids = encoding.encode_to_numpy(b"".join([raw[begin[i]:stop[i]] for i in common.tolist()]).decode(),
                                       allowed_special="all")
        token_at = np.append(0, np.cumsum(token_bytes[ids]))
        token_start = np.zeros(len(first), np.int64)
        token_count = np.zeros(len(first), np.int64)
        bounds = np.searchsorted(token_at, np.append(0, np.cumsum((ends - starts)[common])))
        token_start[movable[first]], token_count[movable[first]] = bounds[:-1], np.diff(bounds)
        apart = np.flatnonzero(~movable[first])
        others = [encoding.encode_to_numpy(raw[begin[i]:stop[i]].decode(), allowed_special="all")
                  for i in first[apart].tolist()]
        token_count[apart] = [len(x) for x in others]
        token_start[apart] = len(ids) + np.cumsum(token_count[apart]) - token_count[apart]
        ids = np.concatenate([ids, *others]).astype(np.uint32)
        count = token_count[which]
        upto = np.cumsum(count)
        ids = ids[np.repeat(token_start[which] - upto + count, count) + np.arange(upto[-1])]
        text_end = np.append(0, upto)[np.searchsorted(starts, offsets)]
        ids = np.insert(ids, text_end[1:], DOCUMENT_END)
        text_end += np.arange(len(text_end))
        for a, b in zip(text_end[:-1].tolist(), text_end[1:].tolist()):
            yield ids[a:b]


def possible_cuts(ids: np.ndarray, starts: np.ndarray, ends_sentence: np.ndarray,
                  inner_step: int = INNER_STEP) -> tuple[np.ndarray, np.ndarray]:
    """Ascending cut positions from 0 to the end, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalty[starts] = penalty[-1] = 0
    known = np.flatnonzero(penalty >= 0)
    for gap in np.flatnonzero(np.diff(known) > inner_step):
        penalty[known[gap] + inner_step:known[gap + 1]:inner_step] = INNER_CUT
    cuts = np.flatnonzero(penalty >= 0)
    return cuts, penalty[cuts]


def choose_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Positions at which sequences begin or end, from the first cut to the last, at least total cost.

    A sequence is padded to ``length``, unless it has a half or a quarter of that.
    Neighbouring cuts may be ``length`` apart at most.
    """
    exact: dict[int, list[int]] = {}
    for part in (length // 2, length // 4):
        at = np.searchsorted(cuts, cuts - part)
        for j in np.flatnonzero((cuts[at] == cuts - part) & (cuts >= part)).tolist():
            exact.setdefault(j, []).append(int(at[j]))
    position, penalty = cuts.tolist(), penalties.tolist()
    cost, came_from = [0] * len(position), [0] * len(position)
    queue, keys, head = [0], [position[0]], 0  # keys rise from the head on
    for j in range(1, len(position)):
        here = position[j]
        while position[queue[head]] < here - length:
            head += 1
        best, before = keys[head] - here + length, queue[head]
        if j in exact:
            for i in exact[j]:
                if cost[i] < best:
                    best, before = cost[i], i
        best += penalty[j] + 1  # one more sequence
        cost[j], came_from[j] = best, before
        key = best + here
        while len(keys) > head and keys[-1] >= key:
            keys.pop()
            queue.pop()
        keys.append(key)
        queue.append(j)
    chosen = [len(position) - 1]
    while chosen[-1]:
        chosen.append(came_from[chosen[-1]])
    return [position[j] for j in reversed(chosen)]


class _Packer:
    """Packs a stream of documents; holds one block of tokens at a time."""

    def __init__(self, folder: str, length: int, with_ids: bool):
        self.folder, self.length, self.with_ids = folder, length, with_ids
        self.next_sequence = TaskContext.get().partitionId() << 33 if TaskContext.get() else 0
        self.parts: list[tuple[object, int, int, np.ndarray]] = []  # document, its tokens, first of these, ids
        self.held = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.parts.append((doc_id, len(ids), 0, ids))
        self.held += len(ids)

    def flush(self, last: bool) -> pa.RecordBatch | None:
        """Pieces of all sequences but the newest, which goes on with the next block, or of all."""
        if not self.parts:
            return None
        ids = np.concatenate([part[3] for part in self.parts]).astype("<u4")
        starts = np.cumsum([0] + [len(part[3]) for part in self.parts[:-1]])
        bounds = choose_cuts(*possible_cuts(ids, starts, _encoding(self.folder)[1],
                                            min(INNER_STEP, self.length)), self.length)
        if not last and len(bounds) > 2:
            bounds.pop()
        bounds, end = np.array(bounds), bounds[-1]
        begin = np.union1d(starts[starts < end], bounds[:-1])
        stop = np.append(begin[1:], end)
        part = np.searchsorted(starts, begin, "right") - 1
        sequence = np.searchsorted(bounds, begin, "right") - 1
        first = np.array([p[2] for p in self.parts])[part] + begin - starts[part]
        data = memoryview(ids).cast("B")
        columns = {
            "doc_id": pa.array([self.parts[p][0] for p in part.tolist()], pa.int64()),
            "start": first, "length": stop - begin,
            "ids_crc32": np.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), stop.tolist())],
                                  np.int64),
            "doc_tokens": np.array([p[1] for p in self.parts])[part],
            "sequence_id": self.next_sequence + sequence, "offset": begin - bounds[sequence],
        }
        if self.with_ids:
            columns["ids"] = pa.ListArray.from_arrays(np.append(begin, end).astype(np.int32), ids[:end].view(np.int32))
        self.next_sequence += len(bounds) - 1
        rest = []
        for (doc_id, total, skipped, own), at in zip(self.parts, starts.tolist()):
            if at + len(own) > end:
                cut = max(0, int(end) - at)
                rest.append((doc_id, total, skipped + cut, own[cut:]))
        self.parts, self.held = rest, sum(len(p[3]) for p in rest)
        return pa.RecordBatch.from_pydict(columns)


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = 1024, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Every token of every document, the closing id included, is in exactly one piece. The pieces of
    a sequence follow each other without gaps, in the stored order of documents. Null and empty
    texts have the closing id alone. Repeated rows are packed each time. ``with_ids`` adds the ids.
    ``tokenizer_dir`` holds the vocabulary and is readable on every executor.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(tokenizer_dir, length, with_ids)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), tokenizer_dir)):
                packer.add(doc_id, ids)
                if packer.held >= BLOCK_TOKENS:
                    yield packer.flush(last=False)
        if (out := packer.flush(last=True)) is not None:
            yield out

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, by piece."""
    return pack_documents(read_table(spark, base, "documents"), os.environ["TOKENIZER_DIR"], with_ids=False)
