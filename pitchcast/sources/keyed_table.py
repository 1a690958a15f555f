"""A persisted table with one row per key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchcast.sources.store import Store

MAX_PENDING_COMMITS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append rows, and reads merge them by key.

    ``merge`` reduces rows to one per key and must be associative, like sum or max. The cost of an
    upsert scales with the changes, not the table size. The table is compacted only once per
    ``max_pending`` upserts, which bounds the read cost.
    """

    store: Store
    merge: Callable[[DataFrame], DataFrame]
    max_pending: int = MAX_PENDING_COMMITS

    def upsert(
        self, changes_df: DataFrame, idempotency_token: str | None = None
    ) -> None:
        """Upsert ``changes_df``. Retrying the last upsert with the same token is a no-op."""
        if idempotency_token is not None and self.store.find(idempotency_token):
            return
        if len(self.store.current()) >= self.max_pending:
            self.store.replace({"rows": self.read()})
        self.store.append({"rows": self.merge(changes_df)}, token=idempotency_token)

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        df = self.store.read("rows")
        return self.merge(df) if len(self.store.current()) > 1 else df
