"""Running balances that reject any change that would leave the balance negative.

Whether a change is accepted depends on all earlier changes, which no window function can express. To avoid one task
per key, the rows are range-partitioned into slices, and each slice computes its closing balance as a function of the
balance carried into it. Deposits and single-unit withdrawals need no individual checks: over a run of them, a balance
``b`` becomes ``max(b + total, floor)``. Larger withdrawals are evaluated sequentially, and the same decisions, and thus
the same formula, hold for a whole range of starting balances. Each slice emits one small summary row with many such
ranges, and balances are then propagated through the summaries. A slice is only rescanned if its carried balance falls
outside all of its ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.operators.ranking import POSITION, SLICE
from tillhouse.session import materialize

Batches = Iterator[pa.RecordBatch]
Columns = tuple[str, str, str]

# Per-slice limits on the ranges explored and on the accept/reject decisions evaluated to find them.
RANGES = 64
MAX_DECISIONS = 2_000_000

_INFINITY = 2**62


class _Range(NamedTuple):
    """Starting balances ``b`` from ``low`` to ``high`` whose closing balance is ``max(b + total, floor)``."""

    low: int
    high: int
    total: int
    floor: int


class _Run:
    """One key's changes, split into withdrawals that need a balance check and the segments between them."""

    def __init__(self, changes: np.ndarray, opening: int):
        self._changes = changes
        self._least = min(opening, 0)
        # With a negative opening balance even a deposit can be rejected, so every change must be checked.
        self._decided = np.flatnonzero((changes < -1) | (opening < 0))
        self._free = changes.copy()
        self._free[self._decided] = 0
        sums = np.r_[0, self._free.cumsum()]
        starts = np.r_[0, self._decided + 1]
        ends = np.r_[self._decided, len(changes)]
        floors = (
            sums[ends] - np.minimum.reduceat(sums, starts)
            if opening >= 0
            else np.full(len(starts), -_INFINITY)
        )
        self._totals = (sums[ends] - sums[starts]).tolist()
        self._floors = floors.tolist()
        self._amounts = changes[self._decided].tolist()

    def decide(self, start: int) -> tuple[_Range, list[bool]]:
        """Return the range of balances with the same accept/reject decisions as ``start``, and those decisions."""
        low = self._least
        high = _INFINITY
        total = self._totals[0]
        floor = self._floors[0]
        accepted = []
        for amount, next_total, next_floor in zip(
            self._amounts, self._totals[1:], self._floors[1:], strict=True
        ):
            accepted.append(max(start + total, floor) + amount >= 0)
            if not accepted[-1]:
                high, amount = min(high, -amount - total - 1), 0
            elif floor + amount < 0:
                low = max(low, -amount - total)
            total = total + amount + next_total
            floor = max(floor + amount + next_total, next_floor)
        return _Range(low, high, total, floor), accepted

    def ranges_around(self, estimate: int) -> list[_Range]:
        """Return adjacent ranges, expanding outwards from the one that contains ``estimate``."""
        ranges = [self.decide(max(estimate, self._least))[0]]
        for _ in range(min(RANGES, MAX_DECISIONS // len(self._totals)) // 2):
            if ranges[0].low > self._least:
                ranges.insert(0, self.decide(ranges[0].low - 1)[0])
            if ranges[-1].high < _INFINITY:
                ranges.append(self.decide(ranges[-1].high + 1)[0])
        # Always include the top range, where nothing is rejected, however far it is from the estimate.
        return (
            ranges
            if ranges[-1].high == _INFINITY
            else [*ranges, self.decide(_INFINITY)[0]]
        )

    def balances(self, start: int) -> np.ndarray:
        """Return the balance before each change, followed by the closing balance.

        The shortfall of the running minimum is the number of rejected single-unit withdrawals.
        """
        deltas = self._free.copy()
        deltas[self._decided] = self._changes[self._decided] * np.array(
            self.decide(start)[1], dtype=bool
        )
        sums = start + np.r_[0, deltas.cumsum()]
        return sums - np.minimum(np.minimum.accumulate(sums) - self._least, 0)


def _key_boundaries(keys: pa.Array) -> np.ndarray:
    key_changed = (
        pc.not_equal(keys[1:], keys[:-1]).fill_null(True).to_numpy(zero_copy_only=False)
    )
    return np.flatnonzero(np.r_[True, key_changed, True])


def _summarise_slice(
    columns: Columns, guesses: Mapping[int, int], batches: Iterable[pa.RecordBatch]
) -> Batches:
    """Yield one summary row with the slice's first and last keys, and the last key's opening balance and ranges."""
    key, opening, change = columns
    first_key, last_row, changes = None, None, []
    for batch in filter(len, batches):
        start = _key_boundaries(batch[key])[-2]
        if start or last_row is None or last_row[key][0] != batch[key][0]:
            changes = []
        changes.append(batch[change][start:].to_numpy())
        first_key = first_key or batch[key][:1]
        last_row = batch[-1:]
    if changes:
        balance = last_row[opening][0].as_py() or 0
        run = _Run(np.concatenate(changes), balance)
        if first_key == last_row[key]:
            ranges = run.ranges_around(guesses.get(last_row[SLICE][0].as_py(), balance))
        else:
            ranges = [run.decide(balance)[0]]
        keys = {
            "number": last_row[SLICE],
            "first_key": first_key,
            "last_key": last_row[key],
        }
        yield pa.record_batch(
            {**keys, "opening": [balance], "ranges": [list(map(list, ranges))]}
        )


def _describe_again(
    by_slice: DataFrame, columns: Columns, guesses: Mapping[int, int], schema: str
) -> list[Row]:
    def summarise(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _summarise_slice(columns, guesses, table.sort_by(POSITION).to_batches())
        )

    return (
        by_slice.filter(col(SLICE).isin(*guesses))
        .groupBy(SLICE)
        .applyInArrow(summarise, schema)
        .collect()
    )


def _propagate_balances(
    slices: Iterable[Row], ranges: Mapping[int, list[_Range]]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the balance carried into each slice, and the subset that falls outside the slice's known ranges.

    For that subset, the closing balance is only an estimate based on the nearest range.
    """
    inherited = {}
    uncovered = {}
    balance = 0
    last_key = None
    for summary in slices:
        continues_key = last_key is not None and summary.first_key == last_key
        if continues_key:
            inherited[summary.number] = balance
        start = (
            balance
            if continues_key and summary.last_key == last_key
            else summary.opening
        )
        nearest = min(
            ranges[summary.number], key=lambda r: max(r.low - start, start - r.high)
        )
        clamped = min(max(start, nearest.low), nearest.high)
        if clamped != start:
            uncovered[summary.number] = start
        balance = max(clamped + nearest.total, nearest.floor)
        last_key = summary.last_key
    return inherited, uncovered


def _compute_carried_balances(sliced_df: DataFrame, columns: Columns) -> dict[int, int]:
    """Return the carried balance for each slice whose first key continues from the previous slice."""
    key_type = sliced_df.schema[columns[0]].dataType.simpleString()
    schema = f"number int, first_key {key_type}, last_key {key_type}, opening long, ranges array<array<long>>"
    projected = sliced_df.select(SLICE, POSITION, *columns)
    slices = new_summaries = sorted(
        projected.mapInArrow(partial(_summarise_slice, columns, {}), schema).collect()
    )
    ranges = {summary.number: [] for summary in slices}
    by_slice = None
    while True:
        for summary in new_summaries:
            ranges[summary.number] += [_Range(*fields) for fields in summary.ranges]
        inherited, uncovered = _propagate_balances(slices, ranges)
        if not uncovered:
            return inherited
        if by_slice is None:
            single_key_slices = [
                summary.number
                for summary in slices
                if summary.first_key == summary.last_key
            ]
            by_slice = materialize(
                projected.filter(col(SLICE).isin(single_key_slices)), folders_by=SLICE
            )
        new_summaries = _describe_again(by_slice, columns, uncovered, schema)


def _replay(
    columns: Columns, inherited: Mapping[int, int], name: str, batches: Batches
) -> Batches:
    key, opening, change = columns
    last_key, balance = None, 0
    for batch in filter(len, batches):
        keys = batch[key]
        changes = batch[change].to_numpy()
        openings = batch[opening].fill_null(0).to_numpy().astype(np.int64)
        if last_key is None:
            openings[0] = inherited.get(batch[SLICE][0].as_py(), openings[0])
        elif keys[0] == last_key:
            openings[0] = balance
        boundaries = _key_boundaries(keys)
        run_ids = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))
        prefix_sums = np.cumsum(changes) - changes
        balances = prefix_sums + (openings - prefix_sums)[boundaries[run_ids]]
        # A plain running sum is correct unless it goes negative, so only recompute overdrawn keys.
        for overdrawn_run in np.unique(run_ids[balances + changes < 0]):
            start, end = boundaries[overdrawn_run : overdrawn_run + 2]
            balances[start:end] = _Run(
                changes[start:end], int(openings[start])
            ).balances(int(openings[start]))[:-1]
        last_key = keys[-1]
        balance = balances[-1] + changes[-1] * (balances[-1] + changes[-1] >= 0)
        yield batch.append_column(name, pa.array(balances, pa.int64()))


def add_balances(
    sliced_df: DataFrame, key: str, opening: str, change: str, name: str
) -> DataFrame:
    """Add a column ``name`` with the key's balance before each row's change is applied.

    ``sliced_df`` must come from ``sort_into_slices``, sorted by ``key`` first. ``opening`` holds the key's opening
    balance on all of its rows, with null treated as 0. ``change`` must be a non-null long, and 0 for a null key.
    """
    columns = (key, opening, change)
    inherited = (
        _compute_carried_balances(sliced_df, columns)
        if sliced_df.rdd.getNumPartitions() > 1
        else {}
    )
    schema = StructType([*sliced_df.schema, StructField(name, LongType())])
    return sliced_df.mapInArrow(partial(_replay, columns, inherited, name), schema)
