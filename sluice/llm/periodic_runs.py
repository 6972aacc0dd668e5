"""Find and collapse stretches of text that repeat the same few words over and over.

A run is a stretch of words in which every word equals the one a period before it. It has at least
two periods and twelve words, its period is the smallest possible, and no neighbouring word continues it.

Each word of a run occurs in it twice at least. So a word that occurs only once within a segment of text belongs to no run
there and splits the segment. That makes other words rare in what is left, until nothing splits any more. Most
text is gone by then, and the segments that remain are compared with themselves at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.text_arrays import text_blocks
from sluice.session import ship_package

LEAST_WORDS = 12
LEAST_PERIODS = 2
PROBES = 12  # more words looked at before a lag is compared in full
MOST_PLACES = 1 << 20  # looked at together
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _stretches(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def split_by_rare_words(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Parts of the given segments of word numbers that may hold runs, as starts and ends."""
    stable = []
    while True:
        long = ends - starts >= LEAST_WORDS
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return sorted(stable)
        segment = np.repeat(np.arange(len(starts)), sizes)
        first = np.cumsum(sizes) - sizes
        places = np.arange(len(segment)) + (starts - first)[segment]
        _, own, counts = np.unique(segment * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        frequent = counts[own] >= LEAST_PERIODS
        unsplit = np.logical_and.reduceat(frequent, first)
        stable += zip(starts[unsplit].tolist(), (starts + sizes)[unsplit].tolist())
        # Segments lie apart in a row of their own, so that no stretch joins two of them.
        apart = np.zeros(len(segment) + len(starts), bool)
        apart[np.arange(len(segment)) + segment] = frequent & ~unsplit[segment]
        a, b = _stretches(apart)
        of = np.searchsorted(first + np.arange(len(first)), a, "right") - 1
        shift = (starts - first)[of] - of
        starts, ends = a + shift, b + shift


def _promising(words: np.ndarray, lags: np.ndarray, known: list[tuple[int, int, int]]) -> np.ndarray:
    """The lags at which the words may have runs that are not known yet.

    The equal words of a run with lag q form a stretch of at least max(12 - q, q), which holds a multiple of that
    number, and to one side of it at least half of the stretch. So it suffices to look there.
    """
    size = len(words)
    least = np.maximum(LEAST_WORDS - lags, lags)
    counts = (size - lags - 1) // least + 1
    which = np.repeat(np.arange(len(lags)), counts)
    place = (np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)) * least[which]
    equal = words[place] == words[place + lags[which]]
    place, lag, half = place[equal], lags[which[equal]], (least[which[equal]] + 1) // 2
    for start, length, period in known:
        if length >= lags[0]:
            other = (place < start) | (place + lag >= start + length) | (lag % period != 0)
            place, lag, half = place[other], lag[other], half[other]
    after, before = np.ones(len(place), bool), np.ones(len(place), bool)
    for probe in range(1, PROBES + 1):
        step = (half - 1) * probe // PROBES
        right, left = np.minimum(place + step, size - 1 - lag), np.maximum(place - step, 0)
        after &= (place + step + lag < size) & (words[right] == words[right + lag])
        before &= (place >= step) & (words[left] == words[left + lag])
        keep = after | before
        place, lag, half, after, before = (x[keep] for x in (place, lag, half, after, before))
    return np.unique(lag)


def _prime_factors(n: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return found + [n] * (n > 1)


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a segment of word numbers as start, length and period."""
    runs, wide, size = [], [], len(words)
    lag, last = 1, size // LEAST_PERIODS
    while lag <= last:
        together = max(1, MOST_PLACES * max(lag, LEAST_WORDS // 2) // size)
        lags = np.arange(lag, min(lag + together, last + 1))
        for q in _promising(words, lags, wide).tolist():
            starts, ends = _stretches(words[q:] == words[:-q])
            long = ends - starts >= max(LEAST_WORDS - q, q)
            starts, ends = starts[long], ends[long] + q
            for factor in _prime_factors(q):
                if not len(starts):
                    break
                shorter = q // factor  # a run that also repeats at this lag has a smaller period
                unequal = np.append(0, np.cumsum(words[shorter:] != words[:-shorter]))
                own = unequal[ends - shorter] > unequal[starts]
                starts, ends = starts[own], ends[own]
            found = list(zip(starts.tolist(), (ends - starts).tolist(), [q] * len(starts)))
            runs += found
            wide += [run for run in found if run[1] >= 2 * LEAST_PERIODS * q]
        lag += together
        wide = [run for run in wide if run[1] >= lag]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_runs(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text its runs, by start and period, and the words that are left of it, joined by spaces."""
    split = [text.split() for text in texts]  # at ASCII white space, as these are bytes
    ends = np.cumsum([len(words) for words in split])
    starts = ends - [len(words) for words in split]
    numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    numbers = numbers.astype(np.int64)
    runs = [[] for _ in texts]
    for a, b in split_by_rare_words(numbers, starts, ends) if len(numbers) else ():
        text = int(np.searchsorted(ends, a, "right"))
        runs[text] += [(a - int(starts[text]) + start, length, period) for start, length, period in scan_lags(numbers[a:b])]
    for words, own in zip(split, runs):
        kept = np.ones(len(words), bool)
        for start, length, period in own:
            kept[start + period:start + length] = False
        yield own, b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents (``text``).

    ``runs`` lists the ``start`` (a word's number from 0), ``length`` and ``period`` of every run in words, by start, then
    period. ``collapsed`` has the words that are left when every run keeps its first period only, joined by one space.
    Words are parted by ASCII white space. Null and empty texts have no runs and no words. Every row
    comes back, repeated ones too; columns named like the added ones are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("runs", "collapsed")
    text_at = docs.columns.index("text")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(text_at)):
                raw = data.tobytes()
                found = list(find_runs([raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]))
                flat = np.array([run for own, _ in found for run in own], np.int64).reshape(-1, 3)
                runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
                bounds = np.append(0, np.cumsum([len(own) for own, _ in found])).astype(np.int32)
                rows = batch.slice(start, len(found))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(bounds, runs),
                     pa.array([left for _, left in found], pa.binary()).view(pa.string())],
                    [*rows.schema.names, "runs", "collapsed"])

    fields = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(collapse, f"{fields}, runs {RUNS}, collapsed string")


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest period. Its columns are null without a run.
    """
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                 F.lit("\n"))), "")
    first = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("_top", first)
    length = -F.col("_top.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", length.alias("length"), "_top.period",
        F.floor(length * 1000 / F.col("_top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
