"""Key lookups in streaming state, so that a micro-batch's cost scales with its size rather than with history.

Joining to a static table or to earlier output rescans that table in every micro-batch. Instead, the table is
streamed once into a stateful aggregation, and each batch receives only the state for its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STATE = "state"


def with_state(
    rows_df: DataFrame, state_input_df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Union ``rows_df`` with the running aggregates ``agg_exprs`` for each key in this batch of ``state_input_df``."""
    state_df = state_input_df.groupBy(*keys).agg(
        F.struct(*map(F.expr, agg_exprs)).alias(_STATE)
    )
    return rows_df.unionByName(state_df, allowMissingColumns=True)


def split_rows_and_states(
    batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch of :func:`with_state` output into data rows and state rows."""
    state_df = batch_df.filter(F.isnotnull(_STATE)).select(*keys, f"{_STATE}.*")
    return batch_df.filter(F.isnull(_STATE)).drop(_STATE), state_df
