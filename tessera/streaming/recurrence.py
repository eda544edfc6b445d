"""Recurrences over keyed streams: a step function carries a small state from row to row.

The stream brings each key's rows in a known order.  A row that does not come after the last
one seen is a copy that was delivered again, and is skipped; so the state holds one position
and whatever the step needs, however long the history.  Results go to an append-only Parquet
table whose log, together with the stream's checkpoint, keeps every row once over restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

Step = Callable[[Any, tuple], tuple[tuple | None, tuple]]


def microseconds(time: str) -> Column:
    """A timestamp without time zone as a whole number that grows with it, whatever the session's zone."""
    minutes = (F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("long")


def recurrence(
    rows: DataFrame, key: str, order: Sequence[Column], step: Step, start: tuple, state_schema: str, result_schema: str
) -> DataFrame:
    """Apply ``step(row, state) -> (result, state)`` to each key's rows in turn, from state ``start``.

    ``order`` are whole numbers by which a key's rows arrive, equal only in copies of a row;
    rows of one micro-batch are sorted by them.  A result is a tuple for ``result_schema``
    without its first column, the key; None gives no row.  Rows with a null key are one key.
    """

    def run(group: tuple, batches: Iterator[pd.DataFrame], held) -> Iterator[pd.DataFrame]:
        last, *state = held.get if held.exists else ([], *start)
        last, state, found = list(last), tuple(state), []
        arrived = [row for batch in batches for row in batch.itertuples(index=False)]
        for at, row in sorted(((list(row.place), row) for row in arrived), key=lambda pair: pair[0]):
            if at > last:
                last = at
                result, state = step(row, state)
                if result is not None:
                    found.append((group[0], *result))
        held.update(([int(x) for x in last], *state))
        yield pd.DataFrame(found, columns=names)

    names = StructType.fromDDL(result_schema).names
    placed = rows.withColumn("place", F.array(*[o.cast("long") for o in order]))
    return placed.groupBy(key).applyInPandasWithState(
        run, result_schema, f"last array<long>, {state_schema}", "append", GroupStateTimeout.NoTimeout
    )


def count_windows(length: int, stride: int, value: Callable[[Any], float], result: Callable[..., tuple[tuple, tuple]]) -> Step:
    """A step that gathers windows of ``length`` values whose starts lie ``stride`` values apart.

    For each full window ``result(number, last row, values, *more)`` returns the result and the
    new ``more``.  The state is (number, values to skip, values held, *more) and starts as
    (0, 0, [], *more); between rows it holds fewer than ``length`` values.
    """

    def step(row: Any, state: tuple) -> tuple[tuple | None, tuple]:
        number, skip, held, *more = state
        if skip:
            return None, (number, skip - 1, held, *more)
        held = [*held, float(value(row))]
        if len(held) < length:
            return None, (number, 0, held, *more)
        found, more = result(number, row, held, *more)
        return found, (number + 1, max(0, stride - length), held[stride:], *more)

    return step


def appended(results: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Process what has arrived, append the results to ``table``, and read the whole table."""
    query = results.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return results.sparkSession.read.schema(results.schema).parquet(table)
