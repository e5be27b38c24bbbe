"""Packing documents into as few training sequences as possible.

Only lengths matter for a packing, and a sequence of n tokens allows n of them. So
Spark counts the pieces of each length, the packing is found for those counts alone,
and every piece then takes its place by its number among the pieces of its length.
Neither the counts nor the plan grow with the corpus.

The plan comes from bin completion. The sequence around the longest piece left is
filled in every way that no other filling dominates, the fullest first. A branch ends
when its wasted room shows that it can't beat the best packing known, which at first
is the best-fit one, and the search ends when no packing could have fewer sequences.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import free_name, written

# A filling is a sorted tuple of lengths, and a packing a list of fillings with their repeats.
Filling = tuple[int, ...]
Packing = list[tuple[Filling, int]]


def least_sequences(counts: dict[int, int], room: int) -> int:
    """A number of sequences that no packing can go below.

    For each length k up to half the room, pieces longer than ``room - k`` stand alone as far
    as those of k and more are concerned, and those over half the room never share one.
    """
    sizes = np.arange(room + 1)
    number = np.array([counts.get(n, 0) for n in range(room + 1)], dtype=object)
    many, total = np.cumsum(number), np.cumsum(number * sizes)
    best = -(-total[room] // room)
    for k in range(1, room // 2 + 1):
        alone, halves = many[room] - many[room - k], many[room - k] - many[room // 2]
        spare = halves * room - (total[room - k] - total[room // 2])
        small = total[room // 2] - total[k - 1]
        best = max(best, alone + halves + max(0, -(-(small - spare) // room)))
    return int(best)


def _repeats(filling: Filling, counts: Counter[int] | np.ndarray) -> int:
    """How often the pieces left allow a filling."""
    return min(int(counts[n]) // copies for n, copies in Counter(filling).items())


def _take(counts: Counter[int] | np.ndarray, filling: Filling, times: int) -> None:
    for n in filling:
        counts[n] -= times


def best_fit(counts: dict[int, int], room: int) -> Packing:
    """Each sequence around the longest piece left takes the longest piece that fits, again and again."""
    left, lengths, packing = Counter(counts), sorted(n for n, c in counts.items() if c), []
    while lengths:
        filling, free, at = [], room, len(lengths)
        while at := bisect_right(lengths, free, 0, at):
            n = lengths[at - 1]
            copies = min(free // n, left[n])
            filling += [n] * copies
            free -= n * copies
            at -= 1
        times = _repeats(tuple(filling), left)
        _take(left, tuple(filling), times)
        packing.append((tuple(filling), times))
        lengths = [n for n in lengths if left[n]] if any(not left[n] for n in filling) else lengths
    return packing


def _dominated(filling: Filling, free: int, present: int, own: list[int]) -> bool:
    """Whether a piece left out fits beside the filling, or in place of a shorter one or of two to four.

    ``present`` has a bit for each length in ``own``. Sums are bits as well, since a filling of
    many short pieces has too many groups of four to go through them one by one.
    """
    sums = [1, 0, 0, 0, 0]
    for n in filling:
        for size in range(4, 0, -1):
            sums[size] |= sums[size - 1] << n
    for n, copies in Counter(filling).items():
        if own[n] == copies:
            present &= ~(1 << n)
    places, reach = sums[0] | sums[2] | sums[3] | sums[4], 0
    # Of one piece, only a longer one can take the place.
    longer = sums[1] << 1 if free else 0
    while reach < free:
        step = min(reach + 1, free - reach)
        places |= places << step
        reach += step
    reach = 1
    while reach < free:
        step = min(reach, free - reach)
        longer |= longer << step
        reach += step
    return bool((places | longer) & present)


def _beside(counts: np.ndarray, longest: int, free: int) -> tuple[list[int], list[int], list[int], int]:
    """What is left beside one piece of ``longest``: numbers by length, lengths up to ``free``, the tokens below each, and a bit for each."""
    own = counts[:free + 1].copy()
    own[longest:longest + 1] -= 1
    lengths = np.flatnonzero(own > 0)
    present = int.from_bytes(np.packbits(own > 0, bitorder="little").tobytes(), "little")
    return own.tolist(), lengths.tolist(), [0, *np.cumsum(lengths * own[lengths]).tolist()], present


def fillings(counts: np.ndarray, longest: int, free: int, waste: int, steps: int, effort: list[int]) -> Iterator[tuple[int, Filling]]:
    """Undominated fillings of the ``free`` tokens beside a piece, each with its waste of at most ``waste``, the fullest first.

    The search takes ``steps`` at most, and no more than ``effort`` still holds. ``counts`` may change
    between two fillings, but must be as before when the next one is asked for: a deep search waits
    at thousands of sequences, so none of them keeps a copy of what was left.
    """
    own, lengths, below, present = _beside(counts, longest, free)
    partial, stack = set(), [((), free, len(lengths), 0)]
    for _ in range(min(steps, effort[0])):
        if not stack:
            break
        effort[0] -= 1
        # The most copies of a length come first, and one fewer waits.
        earlier, room, at, copies = stack.pop()
        if copies:
            stack.append((earlier, room, at, copies - 1))
        chosen, rest = earlier, room
        if at < len(lengths):
            chosen, rest = earlier + (lengths[at],) * copies, room - lengths[at] * copies
        at = bisect_right(lengths, rest, 0, at)
        if rest <= waste and not _dominated(chosen, rest, present, own):
            if rest:
                partial.add((rest, chosen))
            else:
                own = lengths = below = []
                yield 0, chosen
                own, lengths, below, present = _beside(counts, longest, free)
        if at and rest - below[at] <= waste:
            n = lengths[at - 1]
            stack.append((chosen, rest, at - 1, min(rest // n, own[n])))
    own = lengths = below = []
    yield from sorted(partial)


def complete_bins(counts: dict[int, int], room: int, steps: int = 100_000) -> Packing:
    """The packing of ``counts`` pieces by length into sequences of ``room`` tokens.

    It has the fewest sequences possible if the search ends within ``steps``; otherwise it is the
    best one found, never worse than the best fit. Every piece is packed in either case.
    """
    best, total = best_fit(counts, room), sum(n * c for n, c in counts.items())
    least, most, effort = least_sequences(counts, room), sum(times for _, times in best), [steps]
    left = np.array([counts.get(n, 0) for n in range(room + 1)], dtype=np.int64)

    def branches(wasted: int) -> Iterator[tuple[Filling, int, int]]:
        longest = int(np.flatnonzero(left)[-1])
        spare = (most - 1) * room - total - wasted
        for waste, rest in fillings(left, longest, room - longest, spare, 500, effort):
            filling = (longest, *rest)
            times = _repeats(filling, left)
            if waste:
                times = min(times, spare // waste)
            # As many sequences as possible at once, so the search is no deeper than there are lengths.
            for n in sorted({times, 1} - {0}, reverse=True):
                yield filling, n, waste * n

    path, wasted = [], 0
    stack = [branches(0)] if most > least else []
    while stack and effort[0] > 0 and most > least:
        step = next(stack[-1], None)
        if step is None:
            stack.pop()
            if path:
                filling, times, waste = path.pop()
                _take(left, filling, -times)
                wasted -= waste
            continue
        filling, times, waste = step
        if wasted + waste > (most - 1) * room - total:
            continue
        _take(left, filling, times)
        path.append(step)
        wasted += waste
        if not left.any():
            best = [(f, n) for f, n, _ in path]
            most = sum(n for _, n in best)
            stack.append(iter(()))
        else:
            stack.append(branches(wasted))
    return best


def _places(packing: Packing) -> pd.DataFrame:
    """For each filling and length in it: the first number of that length that goes there, and where."""
    rows, used, sequence = [], Counter(), 0
    for filling, times in packing:
        offset = 0
        for n, copies in Counter(filling).items():
            rows.append((n, used[n], copies, sequence, offset))
            used[n] += times * copies
            offset += n * copies
        sequence += times
    found = pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"])
    return found.sort_values(["length", "first"], ignore_index=True)


def _running_number(length: Column) -> Column:
    """A row's number among the rows of its length in the same task, from 0."""
    def number(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: Counter[int] = Counter()
        for batch in batches:
            own = batch.groupby(batch).cumcount() + batch.map(seen).fillna(0).astype("int64")
            seen.update(batch.value_counts().to_dict())
            yield own
    return F.pandas_udf(number, "long")(length)


def pack_pieces(pieces: DataFrame, room: int, length_col: str = "length", steps: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence of ``room`` tokens and the place in it.

    Lengths are from 1 to ``room``; others, nulls too, are an error. Pieces in one sequence lie side by
    side from 0 without a gap or an overlap. Repeated rows each get a place. An empty table stays empty.
    Columns of ``pieces`` with these names keep them, and the new ones end in ``_``.
    """
    task, nth, before = (free_name(pieces, n) for n in ("task", "nth", "before"))
    length = F.col(length_col).cast("long")
    checked = F.when(length.between(1, room), length).otherwise(
        F.raise_error(F.concat(F.lit(f"a piece must have 1 to {room} tokens, not "), F.coalesce(length.cast("string"), F.lit("null")))))
    # Tasks and numbers are data from here on, so they have to be written, not recomputed.
    rows = written(pieces.withColumn(length_col, checked).withColumn(task, F.spark_partition_id())
                   .withColumn(nth, _running_number(F.col(length_col))), "numbered_pieces")
    counts = rows.groupBy(task, length_col).agg(F.count("*").alias(before))
    packing = complete_bins({r[0]: r[1] for r in counts.groupBy(length_col).agg(F.sum(before)).collect()}, room, steps)
    places = _places(packing)
    starts = places["length"].to_numpy() * (1 << 50) + places["first"].to_numpy()

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = places.iloc[np.searchsorted(starts, lengths.to_numpy() * (1 << 50) + numbers.to_numpy(), "right") - 1]
        over = numbers.to_numpy() - at["first"].to_numpy()
        copies = at["copies"].to_numpy()
        return pd.DataFrame({"sequence_id": at["sequence"].to_numpy() + over // copies,
                             "offset": at["offset"].to_numpy() + over % copies * lengths.to_numpy()})

    earlier = Window.partitionBy(length_col).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(task, length_col, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    found = free_name(pieces, "place")
    placed = rows.join(counts, [task, length_col]).withColumn(
        found, F.pandas_udf(place, "sequence_id long, offset long")(length_col, F.col(nth) + F.col(before)))
    return placed.select(*pieces.columns, F.col(f"{found}.sequence_id").alias(free_name(pieces, "sequence_id")),
                         F.col(f"{found}.offset").alias(free_name(pieces, "offset")))


def packed_sequences(placed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """The training sequences: each ``sequence_id`` with its ``ids`` and the ``starts`` of its pieces.

    A sequence holds at most its room in tokens, so no group grows with the corpus.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", ids_col)))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten(f"parts.{ids_col}").alias("ids"), F.col("parts.offset").alias("starts"))
