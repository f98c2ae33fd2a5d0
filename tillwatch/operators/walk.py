"""The stateful scoring step that window functions cannot express, run on Arrow batches inside Spark tasks.

A message is compared with its card's last *accepted* message, so each verdict depends on the previous ones.
Spark sorts the rows by `lane` and `seq`; the scan processes them in order, keeps only the current card's state,
and records the state each message was scored against. The regular rules then produce the verdicts.
"""

from bisect import insort
from collections.abc import Iterable
from itertools import pairwise
from math import asin, cos, dist, radians, sin, sqrt

import numpy as np
import pyarrow as pa

from tillwatch.functions.geo import EARTH_RADIUS_KM
from tillwatch.rules import Rules

Batches = Iterable[pa.RecordBatch]


def arc_km(
    latitude_a: float, longitude_a: float, latitude_b: float, longitude_b: float
) -> float:
    """Return the haversine distance in km. Scalar equivalent of `functions.geo.great_circle_km`."""
    sin_half_dlat = sin(radians(latitude_a - latitude_b) / 2)
    sin_half_dlon = sin(radians(longitude_a - longitude_b) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(latitude_a))
        * cos(radians(latitude_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(min(abs(haversine), 1.0)))


def within_limits(
    rules: Rules, amount: float, ucl: float, distance_km: float, elapsed_s: int
) -> bool:
    """Return whether a message passes both `screening.rule_over_ucl` and `screening.rule_impossible_travel`."""
    exceeds_max_speed = elapsed_s <= 0 or distance_km / elapsed_s > rules.max_kmps
    return not (exceeds_max_speed or amount - ucl * rules.ucl_factor > rules.ucl_margin)


class FixedLimit:
    """A spending limit fixed at the lookup value. Subclasses compute their limit from the state in `basis`."""

    def __init__(self, rules: Rules, basis=None):
        self.rules, self.basis = rules, basis
        self.ucl: float | None = None

    def advance_to(self, renewal_no: int) -> None:
        """Advance to `renewal_no`, the number of renewals that precede the current message."""

    def accept(self, txn_s: int, amount: float) -> None:
        """Update the state with a genuine message."""

    def _work_out(self, amounts: list[float]) -> None:
        if count := len(amounts):
            mean = sum(amounts) / count
            self.ucl = mean + self.rules.sigmas * dist(amounts, [mean] * count) / sqrt(
                count
            )


class MovingLimit(FixedLimit):
    """A limit recomputed after every genuine message. `basis` holds the latest genuine amounts, oldest first."""

    def __init__(self, rules: Rules, basis: list[float]):
        super().__init__(rules, basis)
        self._work_out(basis)

    def accept(self, txn_s: int, amount: float) -> None:
        self.basis = [*self.basis, amount][-self.rules.history_size :]
        self._work_out(self.basis)


class RenewedLimit(FixedLimit):
    """A limit recomputed only at renewals.

    `basis` holds the `ucl` set by renewal `renewal_no` and the `recent` genuine rows, sorted by event time.
    """

    def __init__(self, rules: Rules, basis: dict):
        super().__init__(rules, basis)
        self.ucl = basis["ucl"]

    def advance_to(self, renewal_no: int) -> None:
        if renewal_no != self.basis["renewal_no"]:
            self._work_out(
                [
                    row["amount"]
                    for row in self.basis["recent"]
                    if row["amount"] is not None
                ]
            )
            self.basis |= {"renewal_no": renewal_no, "ucl": self.ucl}

    def accept(self, txn_s: int, amount: float) -> None:
        insort(
            self.basis["recent"],
            {"second": int(txn_s), "amount": amount},
            key=lambda row: row["second"],
        )
        del self.basis["recent"][: -self.rules.history_size]


class SequentialScanner:
    """Scans sorted messages, carrying state across batches.

    Each row holds the message's position (`here`) and the initial state of its lane segment (`stretch`): the
    `trusted` position and, unless the limit is fixed, its `basis`. Rows where `followed` is false are skipped.
    """

    def __init__(self, rules: Rules, limit_kind: type[FixedLimit]):
        self.rules, self.limit_kind = rules, limit_kind
        self.stretch: tuple[int, int] | None = None
        self.position: pa.StructArray | None = None
        self.limit = FixedLimit(rules)
        self.moved = False

    def advance(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Set each row's `trusted`, `ucl` and `distance_km` from the state in effect when the row is processed."""
        rules = self.rules
        num_rows = batch.num_rows
        has_dynamic_limit = "basis" in batch.schema.names
        carried_position = [] if self.position is None else [self.position]
        positions = pa.concat_arrays(
            [batch["here"], batch["trusted"], *carried_position]
        )
        txn_s, latitude, longitude = (
            _to_numpy(positions.field(name)).tolist()
            for name in ("second", "latitude", "longitude")
        )
        amount, ucl, low_score = (
            _to_numpy(batch[name]).tolist() for name in ("amount", "ucl", "low_score")
        )
        segment_keys = list(
            zip(_to_numpy(batch["lane"]).tolist(), _to_numpy(batch["stretch"]).tolist())
        )
        renewal_no = _to_numpy(batch["renewal_no"]).tolist()
        is_scorable = _to_numpy(batch["reason"].is_null()).tolist()

        trusted_indices = [None] * num_rows
        distance_km = [None] * num_rows
        trusted_idx = 2 * num_rows
        for i in np.flatnonzero(_to_numpy(batch["followed"])).tolist():
            if segment_keys[i] != self.stretch:
                self.stretch, trusted_idx = segment_keys[i], num_rows + i
                if has_dynamic_limit:
                    self.limit = self.limit_kind(rules, batch["basis"][i].as_py())
            if has_dynamic_limit:
                self.limit.advance_to(renewal_no[i])
                ucl[i] = ucl[i] if self.limit.ucl is None else self.limit.ucl
            if not is_scorable[i]:
                continue
            trusted_indices[i], distance_km[i] = trusted_idx, arc_km(
                latitude[i], longitude[i], latitude[trusted_idx], longitude[trusted_idx]
            )
            elapsed_s = txn_s[i] - txn_s[trusted_idx]
            if not low_score[i] and within_limits(
                rules, amount[i], ucl[i], distance_km[i], elapsed_s
            ):
                trusted_idx = i
                self.limit.accept(txn_s[i], amount[i])

        self.position, self.moved = (
            positions.slice(trusted_idx, 1),
            trusted_idx < num_rows,
        )
        updated_columns = {
            "trusted": positions.take(pa.array(trusted_indices, pa.int64())),
            "ucl": pa.array(ucl, pa.float64(), mask=_to_numpy(batch["ucl"].is_null())),
            "distance_km": pa.array(distance_km, pa.float64()),
        }
        return pa.record_batch(
            {
                name: updated_columns.get(name, batch[name])
                for name in batch.schema.names
                if name != "basis"
            }
        )


def walk_messages(
    rules: Rules, limit_kind: type[FixedLimit], batches: Batches
) -> Batches:
    """Return every message with the state it was scored against."""
    return map(SequentialScanner(rules, limit_kind).advance, batches)


def walk_to_slice_ends(
    rules: Rules, limit_kind: type[FixedLimit], batches: Batches
) -> Batches:
    """Yield only the final state of each slice, or per-batch part of a slice, that has an accepted message."""
    scanner = SequentialScanner(rules, limit_kind)
    for batch in batches:
        key_changes = np.diff(_to_numpy(batch["lane"])) | np.diff(
            _to_numpy(batch["slice"])
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changes) + 1).tolist(), batch.num_rows]
        ):
            scanner.advance(batch.slice(start, end - start))
            if scanner.moved:
                state = (
                    batch.slice(start, 1)
                    .select(["card_id", "slice"])
                    .append_column("trusted", scanner.position)
                )
                if "basis" in batch.schema.names:
                    state = state.append_column(
                        "basis", pa.array([scanner.limit.basis], batch["basis"].type)
                    )
                yield state


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
