"""Remove long byte strings that also occur in an earlier document, exactly and at any offset.

Copies of an earlier text lose all their strings, so only the first document of each text is searched.
Every 50-byte string contains an anchor: the run of 16 bytes of the least hash in it. Equal strings have
equal anchors, so strings need to be compared only where documents share an anchor. The surroundings of a
shared anchor that hold all its strings are a piece of text. Equal pieces are reduced to their first
document.

A string with 17 bytes or more before its anchor can only recur where those bytes do too. Any other has at least
18 bytes behind the anchor, for which the same holds. Pieces that agree on such a side are cut to the strings of
that side and sorted together in one suffix array, in which equal strings stand side by side. What they all share
is one letter there, since it has the same place in equal strings. Where a widespread passage begins or ends, more
pieces agree than one array should hold. Their strings are grouped by hash instead, which keeps only the first
document of each string before rows are exchanged.

The suffix array is built by Lyndon grouping, in time proportional to the text. Each suffix starts with a longest
Lyndon word and goes on with a smaller suffix. Suffixes with the same word form a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_arrays import mix, span_hashes, text_blocks
from sluice.session import materialise, ship_package
from sluice.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
BEFORE = (LENGTH - ANCHOR) // 2  # strings with so many bytes before their anchor belong to its left side
FROM = LENGTH - BEFORE + 1  # the others have at least so many bytes from their anchor on
SHARED = b"\xff"  # stands for the bytes that all strings of a side share; no UTF-8 text has it
MOST_SORTED = 2000  # pieces in one suffix array, about 70 kB
_PLACE_BITS = 28  # of a byte within a block


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes in ascending order, by Lyndon grouping.

    Groups start as equal first bytes and are finished from the greatest down. Finishing one appends its word
    to the words of the nearest smaller suffixes before its members, which so move to new groups right above
    their old ones. Then the order is read off upwards: the suffixes whose word ends where the next one in
    order starts are found along the same pointers, and each takes the next place of its group.
    """
    n = len(text)
    by_byte: dict[int, list[int]] = {}
    for i, byte in enumerate(text):
        by_byte.setdefault(byte, []).append(i)
    members = [[]] + [by_byte[byte] for byte in sorted(by_byte)]  # group 0 only closes the ring of groups
    group, smaller = [0] * n, [n] * n  # smaller: nearest position before of a lower group; n if not yet known
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    g = len(members) - 1
    below, above = [g, *range(g)], [*range(1, g + 1), 0]
    finished = []
    while g:
        own = members[g] = [i for i in members[g] if group[i] == g]
        finished.append(g)
        grown = []
        for i in own:
            j = i - 1
            while j >= 0 and smaller[j] < n:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                grown.append(j)
        while grown:  # once for each repetition of the word
            targets, again, last = {}, [], -1
            for j in grown:
                if j == last:
                    again.append(j)
                    continue
                last, old = j, group[j]
                if old not in targets:
                    new = targets[old] = len(members)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = above[old] = new
                group[j] = targets[old]
                members[group[j]].append(j)
            grown = again
        g = below[g]
    free, at = [0] * len(members), 0  # next place of each group
    for g in reversed(finished):
        free[g] = at
        at += len(members[g])
    order, following = [0] * n, n
    for rank in range(n):
        j = following - 1
        while j >= 0 and group[j]:
            order[free[group[j]]] = j
            free[group[j]] += 1
            group[j] = 0  # placed
            j = smaller[j]
        following = order[rank]
    return order


def earliest_owners(pieces: list[bytes], owners: list[int], length: int = LENGTH) -> list[list[int]]:
    """For every piece and start of a string in it, the least owner of a piece with an equal string."""
    text = b"".join(pieces)
    found, string, run, least = [0] * len(text), None, [], 0
    owner_at = np.repeat(np.array(owners, np.int64), [len(p) for p in pieces]).tolist()
    begins = np.cumsum([0] + [len(p) for p in pieces]).tolist()
    whole = np.concatenate([np.arange(len(p)) <= len(p) - length for p in pieces]).tolist()
    for i in suffix_array(text):
        if whole[i]:
            here = text[i:i + length]
            if here != string:
                for j in run:
                    found[j] = least
                string, run, least = here, [], owner_at[i]
            run.append(i)
            least = min(least, owner_at[i])
    for j in run:
        found[j] = least
    return [found[a:b - length + 1] for a, b in zip(begins, begins[1:])]


def anchored_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, anchor, first byte, end and place of the anchor of the pieces that hold all strings of each row."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    hashes = span_hashes(data, slice(len(data) - ANCHOR + 1), slice(ANCHOR, None))
    least = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    window, width = LENGTH - ANCHOR + 1, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[rows + 1])
    if not len(starts):
        return none, none, none, none, none
    anchor = (least[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) > 1)))
    last = np.append(first[1:], len(starts)) - 1
    return rows[starts[first]], mix(hashes[anchor[first]]).view(np.int64), starts[first], starts[last] + LENGTH, anchor[first]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in text_blocks(batch.column(2)):
            rows, keys, begin, end, anchor = anchored_pieces(data, offsets)
            own = pa.array(rows + start)
            places = anchor - offsets[rows] << 12 | anchor - begin << 6 | end - anchor
            yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(keys),
                                              pa.array(places)], ["doc_id", "version", "anchor", "place"])


def _unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of the anchor, and the bytes of the piece before it and from it on."""
    return places >> 12, places >> 6 & 63, places & 63


def _side_keys(data: np.ndarray, anchor: np.ndarray, before: np.ndarray, behind: np.ndarray) -> pa.ListArray:
    """Hashes of what all strings of each side share, even for the left side and odd for the right one."""
    there = np.column_stack((before >= BEFORE, behind >= FROM))
    keys = np.column_stack((span_hashes(data, anchor - np.where(there[:, 0], BEFORE, 0), anchor + ANCHOR),
                            span_hashes(data, anchor, anchor + np.where(there[:, 1], FROM, 0))))
    keys = keys >> np.uint64(1) << np.uint64(1) | np.array([0, 1], np.uint64)
    ends = np.append(0, np.cumsum(there.sum(axis=1)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[there].view(np.int64)))


def _identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in text_blocks(batch.column(2)):
            own = batch.column(3).slice(start, len(offsets) - 1)
            places = own.flatten()
            rows = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
            anchor, before, behind = _unpacked(places.to_numpy())
            anchor = anchor + offsets[rows]
            rows = pa.array(rows + start)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), places,
                 pa.array(span_hashes(data, anchor - before, anchor + behind).view(np.int64)),
                 _side_keys(data, anchor, before, behind)], ["doc_id", "version", "place", "piece_id", "sides"])


def _side_cuts(text: pa.Array, cuts: pa.ListArray) -> Iterator[tuple]:
    """For runs of texts: bytes, row and anchor of each cut, its side and piece, and the bytes before and behind the anchor.

    The last two are those that strings of the side can have; how many the piece has more before them comes last.
    """
    for start, data, offsets in text_blocks(text):
        own = cuts.slice(start, len(offsets) - 1)
        side, piece_id, place = own.flatten().flatten()
        rows = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
        anchor, before, behind = _unpacked(place.to_numpy())
        right = side.to_numpy() & 1 == 1
        kept = np.where(right, np.minimum(before, BEFORE - 1), before)
        behind = np.where(right, behind, np.minimum(behind, LENGTH - BEFORE))
        yield data, rows + start, anchor + offsets[rows], side, piece_id, kept, behind, before - kept


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, rows, anchor, side, piece_id, before, behind, skipped in _side_cuts(batch.column(1), batch.column(2)):
            right, data = side.to_numpy() & 1 == 1, data.tobytes()
            edges = (anchor - before, anchor - np.where(right, 0, BEFORE), anchor + np.where(right, FROM, ANCHOR), anchor + behind)
            pieces = [data[a:b] + SHARED + data[c:d] for a, b, c, d in zip(*(e.tolist() for e in edges))]
            yield pa.RecordBatch.from_arrays([side, piece_id, batch.column(0).take(pa.array(rows)), pa.array(skipped),
                                              pa.array(pieces, pa.binary())], ["side", "piece_id", "owner", "skipped", "piece"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, rows, anchor, _, piece_id, before, behind, skipped in _side_cuts(batch.column(1), batch.column(2)):
            counts = before + behind - LENGTH + 1
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = np.repeat(anchor - before, counts) + at
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(data, begin, begin + LENGTH).view(np.int64)),
                 pa.array(np.repeat(piece_id.to_numpy(), counts)), pa.array(at + np.repeat(skipped, counts)),
                 batch.column(0).take(pa.array(np.repeat(rows, counts)))], ["string", "piece_id", "at", "owner"])


def _sorted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for side, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            length = LENGTH + 1 - (FROM if side & 1 else BEFORE + ANCHOR)  # of a string, with the shared bytes as one
            first: dict[bytes, int] = {}
            for p in pieces:
                first[p["piece"]] = min(p["owner"], first.get(p["piece"], p["owner"]))
            if len(first) > 1:
                found = dict(zip(first, map(np.array, earliest_owners(list(first), list(first.values()), length))))
            else:
                found = {piece: np.full(len(piece) - length + 1, owner) for piece, owner in first.items()}
            for p in pieces:
                earlier = found[p["piece"]] < p["owner"]
                if earlier.any():
                    edges = (np.flatnonzero(np.diff(earlier, prepend=False, append=False)) + p["skipped"]).tolist()
                    out += [(p["piece_id"], a, b - 1) for a, b in zip(edges[::2], edges[1::2])]
        columns = zip(*out) if out else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["piece_id", "first", "last"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        found, spans = batch.column(2), batch.column(2).values.flatten()
        first, last = (column.to_numpy() for column in spans)
        ends = found.offsets.to_numpy()
        for doc_id, text, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), ends, ends[1:]):
            data = np.frombuffer((text or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, first[a:b], 1)
            np.add.at(edges, last[a:b] + LENGTH, -1)
            gone = np.cumsum(edges)[:-1] > 0
            runs = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
            kept = data[~gone].tobytes()
            out.append((doc_id, len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        kinds = [pa.int64()] * 4 + [pa.binary(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names)


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.cast("long").alias("first"), last.cast("long").alias("last")).alias("span")


def shared_anchor_pieces(texts: DataFrame) -> DataFrame:
    """The pieces of ``texts`` (``doc_id, version, text``) around anchors that several documents have.

    Rows are ``doc_id, version, place, piece_id, sides``; a place packs where the anchor is and how far the piece
    reaches to both sides of it.
    """
    places = texts.mapInArrow(_places, "doc_id long, version long, anchor long, place long")
    same = Window.partitionBy("anchor")
    wanted = materialise(places.select("*", F.min("doc_id").over(same).alias("a"), F.max("doc_id").over(same).alias("b"))
                         .filter("a < b").groupBy("doc_id", "version").agg(F.collect_set("place").alias("places")))
    return materialise(texts.join(wanted, ["doc_id", "version"]).select("doc_id", "version", "text", "places").mapInArrow(
        _identified, "doc_id long, version long, place long, piece_id long, sides array<long>"))


def shared_sides(pieces: DataFrame) -> DataFrame:
    """``side, crowded`` of the sides that several ``pieces`` have; crowded ones are too many for one array."""
    return (pieces.select("piece_id", F.explode("sides").alias("side")).groupBy("side")
            .agg(F.min("piece_id").alias("a"), F.max("piece_id").alias("b"), F.count("*").alias("n"))
            .filter("a < b").select("side", (F.col("n") > MOST_SORTED).alias("crowded")))


def earlier_strings(strings: DataFrame) -> DataFrame:
    """Runs of ``strings`` that an earlier owner has too: ``piece_id, first, last``."""
    least = (strings.groupBy("string").agg(F.min("owner").alias("least"), F.max("owner").alias("most"))
             .filter("least < most").select("string", "least"))
    found = (strings.join(least, "string").filter("least < owner").groupBy("piece_id")
             .agg(F.sort_array(F.collect_set("at")).alias("at")))
    edge = lambda step: F.filter("at", lambda x: ~F.array_contains("at", x + F.lit(step).cast("long")))
    return found.select("piece_id", F.inline(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last"))))


def repeated_spans(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Runs of starts of strings that an earlier document has: ``doc_id, version, span``.

    Pieces, what they share on a side, and strings on crowded sides count as equal if their 64-bit hashes are. Bytes are cut from the
    texts only for pieces that are partly like another one.
    """
    pieces = materialise(places.groupBy("piece_id").agg(
        F.min(F.struct("doc_id", "version", "place", "sides")).alias("first")).select("piece_id", "first.*"))
    shared = materialise(shared_sides(pieces))
    sides = pieces.select("doc_id", "version", "piece_id", "place", F.explode("sides").alias("side")).join(shared, "side")

    def with_cuts(chosen: DataFrame) -> DataFrame:
        cuts = materialise(chosen.groupBy("doc_id", "version").agg(
            F.collect_list(F.struct("side", "piece_id", "place")).alias("cuts")))
        return texts.join(cuts, ["doc_id", "version"]).select("doc_id", "text", "cuts")

    alike = with_cuts(sides.filter("not crowded")).mapInArrow(
        _cut, "side long, piece_id long, owner long, skipped long, piece binary")
    strings = materialise(with_cuts(sides.filter("crowded")).mapInArrow(
        _strings, "string long, piece_id long, at long, owner long"))
    partly = materialise(alike.groupBy("side").agg(F.collect_list(F.struct("piece_id", "piece", "owner", "skipped")).alias("pieces"))
                         .select("side", "pieces").mapInArrow(_sorted_pieces, "piece_id long, first long, last long")
                         .unionByName(earlier_strings(strings)))
    before, behind = F.shiftright("place", 6).bitwiseAND(63), F.col("place").bitwiseAND(63)
    start, owners = F.shiftright("place", 12) - before, pieces.select("piece_id", F.col("doc_id").alias("owner"))
    return materialise(
        places.join(owners, "piece_id").filter("owner < doc_id")
        .select("doc_id", "version", _span(start, start + before + behind - LENGTH))
        .unionByName(places.join(partly, "piece_id")
                     .select("doc_id", "version", _span(start + F.col("first"), start + F.col("last")))))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans``, the ``kept`` bytes and their SHA-256.

    A byte goes if a 50-byte string that covers it also starts in a document of smaller ``doc_id``.
    Strings are judged on the input, never across documents. Null texts count as empty. Rows with the
    same id don't take from each other; those without an id keep all, and nothing is taken because of
    them. ``kept`` may end within a character. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    known = docs.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    texts = materialise(known.select("doc_id", "version", F.md5("text").alias("digest"),
                                     (F.octet_length("text") - LENGTH).alias("most")))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("owner"))
    copies = texts.join(firsts, "digest").filter("owner < doc_id")
    first_ids = materialise(texts.groupBy("digest").agg(F.min(F.struct("doc_id", "version")).alias("first"))
                            .select("first.*").distinct())
    distinct = materialise(known.join(first_ids, ["doc_id", "version"], "left_semi"))
    spans = (repeated_spans(distinct, shared_anchor_pieces(distinct)).unionByName(copies.select("doc_id", "version", _span(F.lit(0), F.col("most"))))
             .groupBy("doc_id", "version").agg(F.collect_list("span").alias("spans")))
    return docs.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings that earlier documents have."""
    return remove_repeated_strings(read_table(spark, base, "documents")).drop("kept")
