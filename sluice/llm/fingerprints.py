"""Fingerprint documents by sketches from which the differences of two versions can be recovered.

A text is cut into short paragraphs, each with a 64-bit digest. The fingerprint is an invertible Bloom
lookup table: every digest is added to one cell in each of three parts, and a cell holds the exclusive
or of its digests, each of which ends in a checksum. Subtracting two tables, again by exclusive or,
cancels what both texts have. A cell left with a single digest reveals it; taking that digest out of its other cells
reveals more, until all differences are known. Too many differences stop this. Then the digests are
dealt over many tables, enough for the size of both texts, and each that still fails is made larger, with
cells chosen by other bits. What no table gives is found by comparing the few digests themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 3
CELLS = 4  # in each part of a fingerprint
# Sizes that a table of about LOAD differences goes through, and the first bit of the hash that chooses cells.
# Together they use all 40 bits, so no two digests share their cells at every size.
LARGER = ((4, 0), (8, 6), (16, 15), (64, 22), (256, 0))
LOAD = 3
ROUNDS = 12
CHECK_BITS = 24
# A line or sentence with the signs that end it; long ones are cut after 64 characters.
PARAGRAPH = r"[^\n.!?]{1,64}+[\n.!?]*+|[\n.!?]++"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _checksum(value: Column) -> Column:
    return F.xxhash64(value).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs: 40 bits of hash, then a checksum of these."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    hashes = F.array_distinct(F.transform(parts, lambda part: F.shiftrightunsigned(F.xxhash64(part), CHECK_BITS)))
    return F.transform(hashes, lambda h: F.shiftleft(h, CHECK_BITS).bitwiseOR(_checksum(h)))


def _added(cell: Column, place: Column, digests: Column, cells: int) -> Column:
    """A cell after adding those of the digests that belong there; ``place`` has its part's ``bit`` and its number."""
    def add(total: Column, digest: Column) -> Column:
        number = F.call_function("shiftrightunsigned", digest, place["bit"]).bitwiseAND(F.lit(cells - 1).cast("long"))
        return F.when(number == place["number"], total.bitwiseXOR(digest)).otherwise(total)
    return F.aggregate(digests, cell, add)


def _places(cells: int, first: int) -> Column:
    """The place of every cell: which bits of a digest choose within its part, and their value there."""
    bits = cells.bit_length() - 1
    return F.transform(F.sequence(F.lit(0), F.lit(PARTS * cells - 1)), lambda i: F.struct(
        (CHECK_BITS + first + F.floor(i / cells) * bits).cast("int").alias("bit"), (i % cells).cast("long").alias("number")))


def sketch(digests: Column, cells: int = CELLS, first: int = 0) -> Column:
    """The lookup table of a set of digests, with a power of two of ``cells`` in each part.

    Bits of the hash from ``first`` on choose the cells.
    """
    return F.transform(_places(cells, first), lambda place: _added(F.lit(0).cast("long"), place, digests, cells))


def subtract(a: Column, b: Column) -> Column:
    """The table of the digests that only one of two texts has."""
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(table: Column, cells: int = CELLS, first: int = 0) -> Column:
    """The digests in a subtracted table, or null if they can't all be recovered."""
    def single(cell: Column) -> Column:
        check = cell.bitwiseAND(F.lit((1 << CHECK_BITS) - 1))
        return (cell != 0) & (check == _checksum(F.shiftrightunsigned(cell, CHECK_BITS)))

    def state(left: Column, found: Column) -> Column:
        return F.struct(left.alias("cells"), F.array_distinct(F.filter(left, single)).alias("new"), found.alias("found"))

    def step(now: Column, _: Column) -> Column:
        left = F.zip_with(now["cells"], _places(cells, first), lambda cell, place: _added(cell, place, now["new"], cells))
        return F.when(F.size(now["new"]) == 0, now).otherwise(
            let(left, lambda rest: state(rest, F.concat(now["found"], now["new"]))))

    start = let(table, lambda cells_: state(cells_, F.array().cast("array<bigint>")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda end: F.when(
        F.forall(end["cells"], lambda cell: cell == 0), end["found"]))


def _retried(a: Column, b: Column) -> Column:
    """Differences of two small sets of digests, by ever larger tables and at last by the sets themselves."""
    return F.coalesce(*(peel(subtract(sketch(a, *size), sketch(b, *size)), *size) for size in LARGER),
                      F.concat(F.array_except(a, b), F.array_except(b, a)))


def differences(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Digests that only one of two texts has, given both texts' digests and fingerprint tables."""
    def share(a: Column, b: Column, groups: Column, group: Column, by: Callable[[Column], Column]) -> Column:
        own = lambda digests: F.filter(digests, lambda d: F.pmod(by(d), groups) == group)
        return F.struct(own(a).alias("a"), own(b).alias("b"))

    def dealt(groups: Column) -> Column:
        # Two levels of as many groups each, so that every digest is looked at a few times only. The second
        # goes by the checksum, whose bits choose no cells.
        each = F.sequence(F.lit(0), groups - 1)
        return F.flatten(F.transform(each, lambda g: let(
            share(a, b, groups, g, F.xxhash64), lambda part: F.flatten(F.transform(each, lambda h: let(
                share(part["a"], part["b"], groups, h, lambda d: d.bitwiseAND(F.lit((1 << CHECK_BITS) - 1))),
                lambda few: _retried(few["a"], few["b"])))))))

    groups = F.ceil(F.sqrt((F.size(a) + F.size(b)) / F.lit(LOAD))).cast("int")
    return F.coalesce(peel(subtract(table_a, table_b)), let(groups, dealt))


def likeness(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Share of the paragraphs of two texts that both have: 1 for equal texts."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(1 - F.size(differences(a, b, table_a, table_b)) / total)


def as_text(table: Column) -> Column:
    """A lookup table in hexadecimal digits."""
    return F.array_join(F.transform(table, lambda cell: F.lpad(F.hex(cell), 16, "0")), "")


def compare_versions(docs: DataFrame, versions: tuple[str, ...]) -> DataFrame:
    """Fingerprint each document's ``text`` and other texts in the same row, and compare them.

    ``versions`` names the columns of the other texts. Adds ``fingerprint``, and for each version ``<version>_fingerprint`` and
    ``near_<version>``, the share of paragraphs that it has in common with ``text``. Null texts count as
    empty, and two empty texts are alike. Every row comes back, repeated ones too; columns named like the added ones are
    replaced.
    """
    digests = {name: f"_digests_{i}" for i, name in enumerate(("text", *versions))}
    tables = {name: f"_table_{i}" for i, name in enumerate(digests)}
    compared = (docs.withColumns({column: paragraph_digests(F.col(name)) for name, column in digests.items()})
                .withColumns({table: sketch(F.col(digests[name])) for name, table in tables.items()}))
    near = {f"near_{name}": likeness(*(F.col(of[n]) for of in (digests, tables) for n in ("text", name))) for name in versions}
    prints = {"fingerprint": "text"} | {f"{name}_fingerprint": name for name in versions}
    added = {column: as_text(F.col(tables[name])) for column, name in prints.items()} | near
    return compared.select(*[c for c in docs.columns if c not in added], *(value.alias(c) for c, value in added.items()))
