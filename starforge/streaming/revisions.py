"""Track the latest row for each key in a stream, emitting before and after images."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_HEX_DIGITS = 16

STATE_GROUPS = 1 << 12


def track_revisions(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n_groups: int = STATE_GROUPS,
) -> DataFrame:
    """For each key in a micro-batch, emit its latest row ``before`` and ``after`` that batch.

    The latest row has the highest ``order_by`` values, which must be non-null 64-bit integers.
    ``before`` is null for a new key, and ``n_records`` is the key's running row count. An
    aggregation could emit only the new row; including the old one lets downstream aggregates be
    corrected without reading a table.

    Calling a stateful function costs far more than updating a row, so keys are hashed into
    ``n_groups`` groups, each with one call and one compressed state entry. A batch rewrites the
    state of every group it affects. Use about one group per few thousand keys, and do not change
    ``n_groups`` for the lifetime of a checkpoint.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark does no map-side aggregation before shuffling to a stateful function.
        for batch in batches:
            # A task has one core, and must not block on Arrow's threads in a forked worker.
            by_key = pa.table(batch).group_by("key", use_threads=False)
            aggregated = by_key.aggregate([("entry", "max"), ([], "count_all")])
            yield from aggregated.select(["key", "entry_max", "count_all"]).to_batches()

    def update_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_by_key = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        before = {}
        for pdf in pdfs:
            columns = (pdf[name].tolist() for name in ("key", "entry_max", "count_all"))
            for key, entry, n_new in zip(*columns):
                latest, n_records = state_by_key.get(key, (None, 0))
                before.setdefault(key, latest)
                state_by_key[key] = (max(latest or "", entry), n_records + n_new)
        state.update((zlib.compress(json.dumps(state_by_key).encode(), level=1),))
        revisions = [(previous, *state_by_key[key]) for key, previous in before.items()]
        yield pd.DataFrame(revisions, columns=["before", "after", "n_records"])

    # An entry is a JSON row prefixed with its order-preserving sort key, so the max is the latest.
    sort_keys = [
        F.lpad(F.hex(value.bitwiseXOR(-(2**63))), _HEX_DIGITS, "0")
        for value in order_by
    ]
    entries = stream.select(
        F.to_json(F.struct(*keys)).alias("key"),
        F.concat(*sort_keys, F.to_json(F.struct("*"), _JSON_OPTIONS)).alias("entry"),
    )
    encoded_revisions = (
        entries.mapInArrow(
            pre_aggregate, "key string, entry_max string, count_all long"
        )
        .withColumn("group", F.pmod(F.xxhash64("key"), F.lit(n_groups)))
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            outputStructType="before string, after string, n_records long",
            stateStructType="known binary",
            outputMode="update",
            timeoutConf="NoTimeout",
        )
    )
    json_start = F.lit(_HEX_DIGITS * len(order_by) + 1)
    return encoded_revisions.withColumns(
        {
            name: F.from_json(F.substr(name, json_start), stream.schema, _JSON_OPTIONS)
            for name in ("before", "after")
        }
    )
