"""Counts over users, kept current from the users that new batches change.

Every user adds to the counts of the funnel and of retention on their own.
After a batch, the counts therefore move by what the changed users (those with
new rows) count now, less what they counted before; all others are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts import schemas
from bimarts.sources.store import Store, reliable_checkpoint
from bimarts.sources.tables import rows_with_keys

_USER_KEYS = {"users": "id", "enrollments": "user_id"}


class ChangedUsers:
    """The rows of the users that appended batches change, from before these batches and after them."""

    def __init__(self, store: Store):
        self.store = store
        self._found: dict[tuple[str, ...], tuple[list[DataFrame], list[DataFrame]]] = {}

    def rows(self, batches: tuple[str, ...]) -> tuple[list[DataFrame], list[DataFrame]]:
        """Users and enrollments before the ``batches``, and the same with them; the stored tables are read once."""
        if batches not in self._found:
            logs = {name: self.store.appended(name).read() for name in _USER_KEYS}
            is_new = F.col("batch").isin(*batches)
            new = {name: log.where(is_new).drop("batch") for name, log in logs.items()}
            ids = [new[name].select(F.col(key).alias("user")) for name, key in _USER_KEYS.items()]
            changed = ids[0].unionByName(ids[1]).where(F.col("user").isNotNull()).distinct()
            before = []
            for name, key in _USER_KEYS.items():
                stored = self.store.dim(name).unionByName(logs[name].where(~is_new).drop("batch"))
                kept = self.store.table(f"changed_users/{name}", schemas.RAW_TABLES[name])
                before.append(kept.write(rows_with_keys(stored, changed, key)))
            self._found[batches] = before, [b.unionByName(new[name]) for b, name in zip(before, _USER_KEYS)]
        return self._found[batches]


class UserCounts:
    """One set of counts: ``count`` makes them from users and enrollments, with one row for each value of ``keys``."""

    def __init__(self, changed: ChangedUsers, count: Callable[[DataFrame, DataFrame], DataFrame], keys: list[str]):
        self.changed, self.count, self.keys = changed, count, keys
        self.current: DataFrame | None = None
        self.waiting: tuple[str, ...] = ()
        self.counted: set[str] = set()

    def add(self, batch: str) -> None:
        """Note an appended batch for the next refresh."""
        self.waiting += (batch,)

    def refresh(self) -> DataFrame:
        """The counts of all rows as they now stand.

        They come from the whole tables the first time, and when a batch that
        was counted before is added again: its new rows cannot be told apart.
        """
        store = self.changed.store
        if self.current is None or self.counted.intersection(self.waiting):
            counts = self.count(*(store.raw(name) for name in _USER_KEYS))
        elif self.waiting:
            before, after = (self.count(*rows) for rows in self.changed.rows(self.waiting))
            numbers = [c for c in before.columns if c not in self.keys]
            less = before.select(*self.keys, *[(-F.col(c)).alias(c) for c in numbers])
            moved = self.current.unionByName(after).unionByName(less)
            counts = moved.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in numbers])
        else:
            return self.current
        self.current, self.waiting = reliable_checkpoint(counts), ()
        self.counted = set().union(*(store.appended(name).batches() for name in _USER_KEYS))
        return self.current
