"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraph digests.

Each distinct paragraph's digest is added to one cell in each of three tables. A cell holds a count, the XOR of its
digests and the XOR of their checksums. In the difference of two sketches all shared paragraphs cancel, and a cell that
is left with one digest gives it away. Taking that digest out of its other cells exposes more, until all differing
paragraphs are known (Goodrich and Mitzenmacher 2011; Eppstein et al. 2011). The size needed therefore depends on how
much two versions differ, and not on how long they are.

Everything here is a built-in expression on one row. A sketch is the sorted array of its cells that are not empty.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.frames import unused_column_name
from basketrec.llm.columns import whole_text

# Cells per table in a fingerprint, which then decodes up to about 30 differing paragraphs by itself.
DEFAULT_WIDTH = 16

_NUM_TABLES = 3
# Every retry has four times the cells of the last, and the last has this many per table.
_GROWTH_BITS, _WIDEST = 2, 1 << 28
# Peeling needs about log log n rounds where it succeeds. A table that needs more than this is retried larger.
_PEELING_ROUNDS = 24


def paragraph_digests(text: Column) -> Column:
    """The distinct XXH64 digests of a text's paragraphs: its lines that are not blank, without their margins."""
    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\r"))
    )
    return F.array_distinct(
        F.transform(
            F.array_remove(trimmed, ""), lambda paragraph: F.xxhash64(paragraph)
        )
    )


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """A text's sketch as a string of bounded length. Texts with the same set of paragraphs have the same one."""
    return _serialize_sketch(_build_sketch(paragraph_digests(text), F.lit(width)))


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """The change between two stored fingerprints, as in ``compare_versions``, without the texts.

    It is null if the versions differ too much for the fingerprints' width, or if the widths differ.
    """

    def compare(first: Column) -> Column:
        peeled = _peel_sketch(_subtract_sketches(first, _parse_sketch(new)), F.lit(1))
        return _bind_once(
            peeled,
            lambda outcome: F.when(
                _is_decoded(outcome), _summarize_change(first, outcome)
            ),
        )

    return F.when(
        F.substring_index(old, "/", 1) == F.substring_index(new, "/", 1),
        _bind_once(_parse_sketch(old), compare),
    )


def compare_versions(
    docs: DataFrame,
    versions: dict[str, str],
    text_col: str = "text",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each whole text, and its changes towards other versions in the same row.

    ``versions`` maps a name to the column of that version, and adds ``<name>_fingerprint`` and ``<name>_change``. A
    change holds the sorted digests of the ``removed`` and the ``added`` paragraphs, the ``attempts`` that it took,
    and ``likeness``: shared paragraphs over all paragraphs. The first attempt subtracts the two fingerprints. If
    peeling gets stuck, both texts are sketched again four times as large, so the result is exact at any length.

    A null text is empty, and two texts without paragraphs have likeness 1. A paragraph counts once however often it
    occurs. Every row, repeated or not, gives one row, and nothing is shuffled. Other columns pass through, and those
    named like a result are replaced.
    """
    digests = F.transform(
        F.array(*map(whole_text, [text_col, *versions.values()])), paragraph_digests
    )
    sketched = F.transform(
        digests,
        lambda found: _named_struct(
            digests=found, sketch=_build_sketch(found, F.lit(width))
        ),
    )

    def outcome(texts: Column) -> Column:
        changes = F.transform(
            F.slice(texts, 2, len(versions)),
            lambda new: _decode_difference(texts[0], new, width),
        )
        return _named_struct(
            fingerprints=F.transform(texts.sketch, _serialize_sketch), changes=changes
        )

    holder = unused_column_name(docs, "sketches")
    fingerprints = F.col(holder).fingerprints
    changes = F.col(holder).changes
    results = {"fingerprint": fingerprints[0]}
    for place, name in enumerate(versions):
        results |= {
            f"{name}_fingerprint": fingerprints[place + 1],
            f"{name}_change": changes[place],
        }
    return (
        docs.withColumn(holder, _bind_once(sketched, outcome))
        .withColumns(results)
        .drop(holder)
    )


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _entries(digests: Column, sign: int, width: Column) -> Column:
    """The three cells that would hold each digest alone."""

    def cells(digest: Column) -> Column:
        slots = [
            F.pmod(F.xxhash64(digest, F.lit(table)), width) * _NUM_TABLES + table
            for table in range(_NUM_TABLES)
        ]
        return F.array(
            *[
                _named_struct(
                    slot=slot, n=F.lit(sign), digest=digest, check=F.xxhash64(digest)
                )
                for slot in slots
            ]
        )

    return F.flatten(F.transform(digests, cells))


def _sum_cells_by_slot(cells: Column) -> Column:
    """One cell per slot, without the empty ones. Sorting makes this O(n log n) whatever the width."""

    def add(total: Column, cell: Column) -> Column:
        digest = total.digest.bitwiseXOR(cell.digest)
        check = total.check.bitwiseXOR(cell.check)
        return _named_struct(
            slot=total.slot, n=total.n + cell.n, digest=digest, check=check
        )

    def sum_runs(ordered: Column) -> Column:
        def is_edge(at: Column) -> Column:
            return ~F.get(ordered, at - 1).slot.eqNullSafe(F.get(ordered, at).slot)

        def run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(ordered, start + 2, end - start - 1), F.get(ordered, start), add
            )

        edges = F.filter(F.sequence(F.lit(0), F.size(ordered)), is_edge)
        return _bind_once(
            edges,
            lambda found: F.transform(
                found, lambda start, place: run(start, F.get(found, place + 1))
            ),
        )

    sums = _bind_once(F.sort_array(cells), sum_runs)
    return F.filter(
        sums, lambda cell: (cell.n != 0) | (cell.digest != 0) | (cell.check != 0)
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _named_struct(
        width=width, cells=_sum_cells_by_slot(_entries(digests, 1, width))
    )


def _serialize_sketch(sketch: Column) -> Column:
    """The width, a slash, and the cells as ``slot:count:digest:check`` in hexadecimal."""

    def written(cell: Column) -> Column:
        return F.concat_ws(
            ":", *map(F.hex, (cell.slot, cell.n, cell.digest, cell.check))
        )

    return F.concat(
        sketch.width.cast("string"),
        F.lit("/"),
        F.array_join(F.transform(sketch.cells, written), ","),
    )


def _parse_sketch(written: Column) -> Column:
    def number(digits: Column) -> Column:
        high, low = [
            F.conv(F.substring(F.lpad(digits, 16, "0"), at, 8), 16, 10).cast("long")
            for at in (1, 9)
        ]
        return F.shiftleft(high, 32).bitwiseOR(low)

    listed = F.array_remove(F.split(F.substring_index(written, "/", -1), ","), "")
    numbers = F.transform(listed, lambda cell: F.transform(F.split(cell, ":"), number))
    cells = F.transform(
        numbers,
        lambda of: _named_struct(
            slot=of[0], n=of[1].cast("int"), digest=of[2], check=of[3]
        ),
    )
    return _named_struct(
        width=F.substring_index(written, "/", 1).cast("int"), cells=cells
    )


def _subtract_sketches(old: Column, new: Column) -> Column:
    def negated(cell: Column) -> Column:
        return _named_struct(
            slot=cell.slot, n=-cell.n, digest=cell.digest, check=cell.check
        )

    return _named_struct(
        width=old.width,
        cells=_sum_cells_by_slot(F.concat(old.cells, F.transform(new.cells, negated))),
    )


def _peel_sketch(difference: Column, attempts: Column) -> Column:
    """Take all exposed digests out at once, round after round. Cells are left over if that gets stuck."""

    def exposed(cells: Column, sign: int) -> Column:
        alone = F.filter(
            cells,
            lambda cell: (cell.n == sign) & (F.xxhash64(cell.digest) == cell.check),
        )
        return F.array_distinct(alone.digest)

    def peel(sketch: Column) -> Column:
        def take_out(state: Column, found: Column) -> Column:
            opposite = _entries(found.removed, -1, sketch.width), _entries(
                found.added, 1, sketch.width
            )
            return _named_struct(
                cells=_sum_cells_by_slot(F.concat(state.cells, *opposite)),
                removed=F.concat(state.removed, found.removed),
                added=F.concat(state.added, found.added),
                stuck=F.size(found.removed) + F.size(found.added) == 0,
                attempts=attempts,
            )

        def step(state: Column, _: Column) -> Column:
            found = _named_struct(
                removed=exposed(state.cells, 1), added=exposed(state.cells, -1)
            )
            ended = state.stuck | _is_decoded(state)
            return F.when(ended, state).otherwise(
                _bind_once(found, lambda bound: take_out(state, bound))
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_PEELING_ROUNDS)),
            _init_peeling_state(sketch, attempts),
            step,
        )

    return _bind_once(difference, peel)


def _init_peeling_state(sketch: Column, attempts: Column) -> Column:
    none = F.array().cast("array<long>")
    return _named_struct(
        cells=sketch.cells,
        removed=none,
        added=none,
        stuck=F.lit(False),
        attempts=attempts,
    )


def _is_decoded(outcome: Column) -> Column:
    return (F.size(outcome.cells) == 0) & (outcome.attempts > 0)


def _decode_difference(old: Column, new: Column, width: int) -> Column:
    def attempt(outcome: Column, tried: Column) -> Column:
        def sketch_of(text: Column) -> Column:
            return F.when(tried == width, text.sketch).otherwise(
                _build_sketch(text.digests, tried)
            )

        difference = _bind_once(
            F.transform(F.array(old, new), sketch_of),
            lambda both: _subtract_sketches(both[0], both[1]),
        )
        return F.when(_is_decoded(outcome), outcome).otherwise(
            _peel_sketch(difference, outcome.attempts + 1)
        )

    def finish(outcome: Column) -> Column:
        failure = F.raise_error(
            F.lit("two versions differ by more than the widest sketch can hold")
        )
        return F.when(
            _is_decoded(outcome), _summarize_change(old.sketch, outcome)
        ).otherwise(failure)

    widths = [
        width << shift
        for shift in range(0, 32, _GROWTH_BITS)
        if width << shift < _WIDEST
    ]
    return F.aggregate(
        F.lit([*widths, _WIDEST]),
        _init_peeling_state(old.sketch, F.lit(0)),
        attempt,
        finish,
    )


def _summarize_change(old: Column, outcome: Column) -> Column:
    paragraphs = (
        F.aggregate(old.cells.n, F.lit(0), lambda total, n: total + n) / _NUM_TABLES
    )
    likeness = F.try_divide(
        paragraphs - F.size(outcome.removed), paragraphs + F.size(outcome.added)
    )
    return _named_struct(
        likeness=F.coalesce(likeness, F.lit(1.0)),
        removed=F.sort_array(outcome.removed),
        added=F.sort_array(outcome.added),
        attempts=outcome.attempts,
    )
