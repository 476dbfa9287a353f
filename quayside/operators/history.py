"""Reconstruct current and historical table states from a snapshot and a change data capture (CDC) feed.

An INSERT contains a key's new row, and any other action deletes the key. An update is a DELETE and
an INSERT with the same ``commit_version``. Changes can arrive late, duplicated or out of order, so
nothing here depends on row order, and changes are deduplicated before any window function runs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from quayside.functions.times import timestamp_lit
from quayside.operators.frames import latest_per_key, union_by_name
from quayside.operators.joins import (
    left_join_small_to_large,
    lookup_join,
    prefilter_by_keys,
)
from quayside.operators.ordered import (
    SlicedOrder,
    next_row,
    previous_row,
    running_max,
    running_sum,
)
from quayside.sizes import with_size_statistics

INSERT = "INSERT"
DELETE = "DELETE"
LATENESS_THRESHOLD = timedelta(hours=1)


def is_insert() -> Column:
    """Return whether a change is an INSERT."""
    return col("change_action") == INSERT


def is_late(threshold: timedelta = LATENESS_THRESHOLD) -> Column:
    """Return whether a change was published more than ``threshold`` after it was made."""
    return col("published_at") > col("changed_at") + expr(
        f"INTERVAL {threshold.total_seconds()} SECONDS"
    )


def change_rank() -> Column:
    """Return a sort key that ranks the change determining a key's final state highest."""
    return struct("commit_version", is_insert().alias("is_insert"), "change_id")


def to_change_records(pairs: DataFrame) -> DataFrame:
    """Convert ``before`` and ``after`` structs, null where the row is absent, to DELETE and INSERT records."""
    before, after = col("before"), col("after")
    records = array(
        struct(before.alias("row"), lit(DELETE).alias("change_action")),
        struct(after.alias("row"), lit(INSERT).alias("change_action")),
    )
    return (
        pairs.where(~before.eqNullSafe(after))
        .select(
            inline(records), (before.isNotNull() & after.isNotNull()).alias("is_update")
        )
        .where("row IS NOT NULL")
        .select("row.*", "change_action", "is_update")
    )


@dataclass(frozen=True)
class TableHistory:
    """A ``snapshot`` with one row per ``key``, and the ``changes`` made to it since."""

    snapshot: DataFrame
    changes: DataFrame
    key: str

    def until(self, time: datetime) -> TableHistory:
        """Return the history up to and including a commit time, regardless of when changes were published."""
        return replace(
            self, changes=self.changes.where(col("changed_at") <= timestamp_lit(time))
        )

    def only(self, *columns: str) -> TableHistory:
        """Project the history to the key and ``columns``, so other columns are pruned from every shuffle."""
        return replace(self, snapshot=self.snapshot.select(self.key, *columns))

    def state(self) -> DataFrame:
        """Return the table with all changes applied."""
        latest_changes = self.changes.groupBy(self.key).agg(
            self._decision(lit(True)).alias("decision")
        )
        upserts = latest_changes.where("decision.row IS NOT NULL").select(
            "decision.row.*"
        )
        return self.snapshot.join(latest_changes, self.key, "left_anti").unionByName(
            upserts
        )

    def states(
        self, touched: Column | None = None, **change_filters: Column
    ) -> DataFrame:
        """Compute several states in one pass over the feed, for all keys or those with a change matching ``touched``.

        Each keyword argument adds a struct column holding the row after applying the changes that match its
        condition, or null if the key is absent in that state. ``last_changed_at`` is the time of the key's last change.
        """
        changes = self.changes
        if touched is not None:
            changes = prefilter_by_keys(
                changes, changes.where(touched).select(self.key).distinct()
            )
        latest_changes = changes.groupBy(self.key).agg(
            bool_or(lit(True) if touched is None else touched).alias("touched"),
            F.max("changed_at").alias("last_changed_at"),
            *[
                self._decision(condition).alias(name)
                for name, condition in change_filters.items()
            ],
        )
        snapshot_rows = self.snapshot.select(self.key, self._row().alias("original"))
        if touched is None:
            joined = latest_changes.join(snapshot_rows, self.key, "full")
        else:
            joined = left_join_small_to_large(
                latest_changes.where("touched"), snapshot_rows, self.key
            )
        state_exprs = [
            f"IF({name} IS NULL, original, {name}.row) AS {name}"
            for name in change_filters
        ]
        return joined.selectExpr(self.key, "last_changed_at", *state_exprs)

    def net_changes(self, old: Column, new: Column) -> DataFrame:
        """Return the net changes between two states, each defined by a filter on the changes to apply."""
        filtered_history = replace(self, changes=self.changes.where(old | new))
        return to_change_records(
            filtered_history.states(
                touched=(old & ~new) | (new & ~old), before=old, after=new
            )
        )

    def versions(self) -> DataFrame:
        """Return every row version (SCD Type 2) with ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``."""
        value_cols = [name for name in self.snapshot.columns if name != self.key]
        commits = latest_per_key(
            self.changes.drop("is_update", "published_at"),
            [self.key, "commit_version"],
            change_rank(),
        )
        timeline = union_by_name(
            [self.snapshot.withColumn("change_action", lit(INSERT)), commits]
        )
        versioned = SlicedOrder(self.changes, [self.key], ["commit_version"]).scan(
            timeline,
            {
                "version_no": running_sum(is_insert().cast("int")),
                "next": next_row("changed_at"),
            },
        )
        return versioned.where(is_insert()).selectExpr(
            self.key,
            "version_no",
            *value_cols,
            "changed_at AS valid_from",
            "next.changed_at AS valid_to",
            "next IS NULL AS is_current",
        )

    def at_events(self, events: DataFrame, event_id: str, time: str) -> DataFrame:
        """Add ``state`` to each distinct event: its key's row as of the event time, or null if absent.

        This as-of join unions events and changes into one timeline per key and forward-fills the
        highest-ranked change, so an event never matches more than one change.
        """
        ranked_change = struct(
            change_rank().alias("rank"), when(is_insert(), self._row()).alias("row")
        )
        changes = self.changes.select(
            self.key, col("changed_at").alias("_time"), ranked_change.alias("_decision")
        )
        null_rank = lit(None).cast(
            changes.schema["_decision"].dataType["rank"].dataType
        )
        initial_state = struct(null_rank.alias("rank"), self._row().alias("row"))
        timed_events = events.withColumn("_time", col(time))
        timeline = union_by_name(
            [
                self.snapshot.select(self.key, initial_state.alias("_decision")),
                changes.groupBy(self.key, "_time").agg(
                    F.max("_decision").alias("_decision")
                ),
                timed_events.distinct(),
            ]
        )
        # Nulls sort first: snapshot rows have no time, and changes have no event id.
        order = SlicedOrder(
            union_by_name([changes, timed_events]), [self.key], ["_time", event_id]
        )
        filled = order.scan(timeline, {"_current": running_max(col("_decision"))})
        return filled.where(isnotnull(event_id)).select(
            *events.columns, col("_current.row").alias("state")
        )

    def daily_counts(self, column: str, start_date: date, end_date: date) -> DataFrame:
        """Return ``num_rows`` for each value of ``column`` at the end of each ``as_of_date``.

        Each key's daily states are converted to +1/-1 deltas, which are summed into a running total. No
        window partition holds more than one row per day, and the table is never rebuilt for each day.
        """
        day = greatest(col("changed_at").cast("date"), lit(start_date)).alias("day")
        ranked_change = struct(
            change_rank().alias("rank"), when(is_insert(), struct(column)).alias("row")
        )
        null_rank = lit(None).cast(
            "struct<commit_version: bigint, is_insert: boolean, change_id: bigint>"
        )
        initial_state = struct(null_rank.alias("rank"), struct(column).alias("row"))
        changes = self.until(datetime.combine(end_date, datetime.max.time())).changes
        daily_changes = changes.groupBy(self.key, day).agg(
            F.max(ranked_change).alias("decision")
        )
        snapshot_rows = self.snapshot.select(self.key, initial_state.alias("decision"))
        timeline = union_by_name([snapshot_rows, daily_changes])
        key_window = Window.partitionBy(self.key).orderBy("day")
        deltas = (
            timeline.withColumn("arrived", F.max("decision").over(key_window)["row"])
            .withColumn("departed", lag("arrived").over(key_window))
            .selectExpr("day", "stack(2, arrived, 1, departed, -1) AS (row, step)")
            .where("row IS NOT NULL")
            .groupBy(
                col("row")[column].alias(column),
                coalesce("day", lit(start_date)).alias("day"),
            )
            .agg(F.sum("step").alias("step"))
        )
        value_window = Window.partitionBy(column).orderBy("day")
        interval_end = coalesce(
            date_sub(lead("day").over(value_window), 1), lit(end_date)
        )
        intervals = deltas.withColumns(
            {"num_rows": F.sum("step").over(value_window), "until": interval_end}
        )
        as_of_date = explode(sequence("day", "until")).alias("as_of_date")
        return intervals.where("num_rows > 0").select(as_of_date, column, "num_rows")

    def problems(self, lateness_threshold: timedelta = LATENESS_THRESHOLD) -> DataFrame:
        """Replay the feed and return one row per change and ``problem``.

        REDELIVERED: delivered more than once. LATE: published late. HALF_UPDATE: an update missing
        its matching DELETE or INSERT. DOUBLE_INSERT: inserts an existing key. MISSING_ROW: deletes a
        nonexistent key. STALE_DELETE: the deleted values differ from the key's current row.
        """
        commit_keys = [self.key, "commit_version"]
        changes = self.changes.withColumn("inserts", is_insert())
        deduplicated = changes.groupBy(*changes.columns).agg(count("*").alias("copies"))
        timeline = union_by_name(
            [self.snapshot.withColumn("inserts", lit(True)), deduplicated]
        ).withColumn("row", self._row())
        order = SlicedOrder(
            changes, [self.key], ["commit_version", "inserts", "change_id"]
        )
        replayed = order.scan(
            timeline, {"before": previous_row("inserts", "row")}
        ).where("change_id IS NOT NULL")

        key_exists = coalesce("before.inserts", lit(False))
        is_delete = col("change_action") == DELETE
        conditions = {
            "REDELIVERED": col("copies") > 1,
            "LATE": is_late(lateness_threshold),
            "DOUBLE_INSERT": col("inserts") & key_exists,
            "MISSING_ROW": is_delete & ~key_exists,
            "STALE_DELETE": is_delete & key_exists & (col("row") != col("before.row")),
        }
        problem_codes = array(
            *[when(condition, problem) for problem, condition in conditions.items()]
        )
        replay_problems = replayed.select(
            "change_id", explode(problem_codes).alias("problem"), self.key
        )

        incomplete_commits = (
            self.changes.groupBy(*commit_keys)
            .agg(
                (
                    bool_or("is_update")
                    & (F.min("change_action") == F.max("change_action"))
                ).alias("lone")
            )
            .where("lone")
        )
        unpaired_updates = lookup_join(
            self.changes.where("is_update"),
            with_size_statistics(incomplete_commits.select(*commit_keys)),
            commit_keys,
            "left_semi",
        )
        commit_problems = unpaired_updates.select(
            "change_id", lit("HALF_UPDATE").alias("problem"), self.key
        ).distinct()
        return replay_problems.where("problem IS NOT NULL").unionByName(commit_problems)

    def _row(self) -> Column:
        return struct(*self.snapshot.columns)

    def _decision(self, change_filter: Column) -> Column:
        """Aggregate to the latest matching change: a struct whose ``row`` is null for a delete, or null if none match."""
        return max_by(
            struct(when(is_insert(), self._row()).alias("row")),
            when(change_filter, change_rank()),
        )
