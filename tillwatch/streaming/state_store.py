"""A scorer that keeps each card's profile in Spark's state store, optimized for many small micro-batches."""

from collections.abc import Iterator
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, col, expr, lit, unix_micros, unix_seconds
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tillwatch import schemas
from tillwatch.functions.numbers import finite_or_null
from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.postcodes import enrich_with_location
from tillwatch.operators.screening import classify, travel_speed, unscored_reason
from tillwatch.operators.walk import arc_km, within_limits
from tillwatch.rules import Rules
from tillwatch.storage.folders import VersionedValue
from tillwatch.streaming.job import computed_batch
from tillwatch.streaming.scorer import Scorer

_POSITION_FIELDS = ("second", "latitude", "longitude", "place")
_PROFILE_FIELDS = ("ucl", "score", *_POSITION_FIELDS)
# IDs are passed as strings because pandas converts an integer column with nulls to float, losing precision.
_CARD_STATE_SCHEMA = ", ".join(
    [*(f"{name} DOUBLE" for name in _PROFILE_FIELDS), "last_seq STRING"]
)
_MESSAGE_FIELDS = schemas.parse_fields(
    f"seq BIGINT, received_us BIGINT, txn_s BIGINT, {schemas.PAYLOAD}"
)
# The profile fields set by each update type. Within one publish, updates are applied in this order.
_UPDATE_FIELD_GROUPS = (
    _PROFILE_FIELDS,
    ("ucl", *_POSITION_FIELDS),
    ("ucl",),
    ("score",),
)
_PUBLISH, _PUBLISH_KEEPING_SCORE, _LIMIT, _SCORE, _JUDGE = range(5)


class StateStoreScorer(Scorer):
    """Produces the same verdicts and tables as `Scorer` without rereading any lookup file.

    The lookup is loaded as the initial state on the first run. Later profile, limit and score updates are read as
    streams and applied to a card's state before the messages in the same micro-batch. A single task scores all of a
    card's messages in a micro-batch, so limit the source's batch size and use `Scorer` for backlogs.

    Requires the RocksDB state store, which `build_session` configures.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        lookup = self.warehouse.lookup
        loaded_versions = VersionedValue(self.folder / "loaded_versions")
        source_tables = (lookup.profiles, lookup.limits, lookup.scores)
        if loaded_versions.count() == 0:
            loaded_versions.add([table.version() for table in source_tables])
        profiles, limits, scores = (
            table.stream().where(col("write_no") > version)
            for table, version in zip(source_tables, loaded_versions.last())
        )
        messages = self._placed(parse_transactions(stream)).withColumns(
            {
                "received_us": unix_micros("received_at"),
                "txn_s": unix_seconds("txn_ts"),
                "kind": lit(_JUDGE),
            }
        )
        publish_kind = expr(
            f"if(score_publish_no = publish_no, {_PUBLISH}, {_PUBLISH_KEEPING_SCORE})"
        )
        events = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [
                messages.withColumn(
                    "message",
                    array(*(col(name).cast("string") for name in _MESSAGE_FIELDS)),
                ),
                self._placed(profiles).withColumn("kind", publish_kind),
                limits.withColumn("kind", lit(_LIMIT)),
                scores.withColumn("kind", lit(_SCORE)),
            ],
        )
        sort_exprs = (
            f"coalesce(publish_no, {2**63 - 1}) AS era",
            "kind",
            "coalesce(write_no, seq) AS turn",
        )
        return _group_by_card(
            events, *sort_exprs, "amount", "message"
        ).transformWithStateInPandas(
            _CardProcessor(self.rules),
            f"{_CARD_STATE_SCHEMA}, message ARRAY<STRING>, distance_km DOUBLE",
            outputMode="append",
            timeMode="none",
            initialState=_group_by_card(
                self._placed(lookup.read()), "string(last_seq) AS last_seq"
            ),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        position_cols = ("last_postcode", "last_ts", "last_seq")
        with computed_batch(batch) as messages_with_state:
            features = messages_with_state.selectExpr(
                *(
                    f"CAST(message[{i}] AS {sql_type}) AS {name}"
                    for i, (name, sql_type) in enumerate(_MESSAGE_FIELDS.items())
                ),
                "timestamp_micros(received_us) AS received_at",
                "timestamp_seconds(txn_s) AS txn_ts",
                "ucl",
                "int(score) AS score",
                "int(place) AS last_postcode",
                "timestamp_seconds(bigint(second)) AS last_ts",
                "bigint(last_seq) AS last_seq",
                "latitude AS last_latitude",
                "distance_km",
            )
            features = enrich_with_location(features, self.postcodes).withColumn(
                "reason", unscored_reason()
            )
            null_if_unscored = {
                name: expr(f"if(reason IS NULL, {name}, NULL)")
                for name in position_cols
            }
            self.store(
                classify(
                    travel_speed(features.withColumns(null_if_unscored)), self.rules
                ),
                label,
            )

    def _placed(self, df: DataFrame) -> DataFrame:
        position_cols = {"second": unix_seconds("txn_ts"), "place": col("postcode")}
        return enrich_with_location(df, self.postcodes).withColumns(position_cols)


def _group_by_card(df: DataFrame, *extra_exprs: str) -> GroupedData:
    """Group rows by card. Rows with a null `card_id` have no state and are salted across 64 separate keys."""
    key_expr = "coalesce(string(card_id), concat('none ', hash(*) & 63)) AS card"
    profile_exprs = (f"double({name}) AS {name}" for name in _PROFILE_FIELDS)
    return (
        df.withColumn("ucl", finite_or_null("ucl"))
        .selectExpr(key_expr, *profile_exprs, *extra_exprs)
        .groupBy("card")
    )


class _CardProcessor(StatefulProcessor):
    """Applies a card's updates, then emits its messages in arrival order, each with the state it was scored against."""

    def __init__(self, rules: Rules):
        self.rules = rules

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("card", _CARD_STATE_SCHEMA)

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues
    ) -> None:
        self.state.update(
            tuple(
                _to_python_scalar(initialState.at[0, name])
                for name in schemas.parse_fields(_CARD_STATE_SCHEMA)
            )
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues
    ) -> Iterator[pd.DataFrame]:
        state_fields = list(schemas.parse_fields(_CARD_STATE_SCHEMA))
        stored_state = self.state.get()
        card_state = dict(zip(state_fields, stored_state or [None] * len(state_fields)))
        has_profile = stored_state is not None
        output_rows = []
        for event in (
            pd.concat(rows).sort_values(["era", "kind", "turn"]).itertuples(index=False)
        ):
            if event.kind == _JUDGE:
                output_rows.append(
                    (
                        *card_state.values(),
                        event.message,
                        self._judge(event, card_state),
                    )
                )
            elif has_profile := has_profile or event.kind == _PUBLISH:
                card_state |= {
                    name: _to_python_scalar(getattr(event, name))
                    for name in _UPDATE_FIELD_GROUPS[event.kind]
                }
                if event.kind in (_PUBLISH, _PUBLISH_KEEPING_SCORE):
                    card_state["last_seq"] = None
        if has_profile and tuple(card_state.values()) != stored_state:
            self.state.update(tuple(card_state.values()))
        if output_rows:
            yield pd.DataFrame(
                output_rows, columns=[*state_fields, "message", "distance_km"]
            )

    def _judge(self, message, card_state: dict) -> float | None:
        """Update the location in `card_state` for a genuine message. Return the distance in km, or None if unscorable."""
        required_values = [
            message.amount,
            message.latitude,
            message.second,
            *(card_state[name] for name in _PROFILE_FIELDS),
        ]
        if any(map(pd.isna, required_values)):
            return None
        distance_km = arc_km(
            message.latitude,
            message.longitude,
            card_state["latitude"],
            card_state["longitude"],
        )
        score_ok = card_state["score"] >= self.rules.min_score
        if score_ok and within_limits(
            self.rules,
            message.amount,
            card_state["ucl"],
            distance_km,
            message.second - card_state["second"],
        ):
            card_state |= {
                name: getattr(message, name) for name in _POSITION_FIELDS
            } | {"last_seq": str(message.turn)}
        return distance_km


def _to_python_scalar(value: float | str | None) -> float | str | None:
    return None if pd.isna(value) else value if isinstance(value, str) else float(value)
