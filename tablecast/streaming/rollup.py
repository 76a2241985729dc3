"""Incremental aggregation over the latest row per key.

Spark cannot chain a streaming aggregation onto the updates of another, which "latest row per key, then totals per
group" would require. Instead, the latest rows are kept only in a stored table. Each micro-batch reads only the affected
buckets of that table and recomputes only the affected groups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablecast.operators.ordering import latest_per_key
from tablecast.operators.skew import attach
from tablecast.runtime import materialize, materialize_lookup
from tablecast.sources.store import StoredTable
from tablecast.streaming.runner import run_foreach_batch


@dataclass(frozen=True)
class LatestRollup:
    """Maintains ``summaries`` as ``summarize`` applied to ``winners``, the row with the highest ``precedence`` per key.

    The key of ``summaries`` must be a subset of the key of ``winners``, and ``winners`` must be bucketed by it.
    The optional ``extend`` hook can enrich or filter a batch; it also receives the IDs of the affected buckets.
    """

    winners: StoredTable
    precedence: Sequence[str]
    summaries: StoredTable
    summarize: Callable[[DataFrame], DataFrame]
    extend: Callable[[DataFrame, Sequence[int]], DataFrame] | None = None

    def follow(self, stream: DataFrame, output_dir: str) -> DataFrame:
        """Process all available data in the stream and return the summaries."""
        run_foreach_batch(stream, output_dir, "append", self.merge)
        return self.summaries.read()

    def merge(self, batch: DataFrame) -> None:
        """Merge a micro-batch into both tables. This is idempotent, so a batch can be replayed after a restart."""
        key = self.winners.key
        updates = materialize_lookup(latest_per_key(batch, key, self.precedence))
        bucket_ids = self.winners.buckets.touched_by(updates)
        latest = self.extend(updates, bucket_ids) if self.extend else updates
        if self.winners.exists():
            affected_groups = updates.select(self.summaries.key).distinct()
            existing = attach(
                self.winners.read(bucket_ids),
                affected_groups,
                self.summaries.key,
                "left_semi",
            )
            latest = materialize(
                latest_per_key(existing.unionByName(latest), key, self.precedence)
            )
        self.winners.upsert(latest.join(updates, key, "left_semi"))
        self.summaries.upsert(self.summarize(latest))
