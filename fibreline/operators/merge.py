"""Merges of change rows into keyed tables, as pure DataFrame functions.

Targets are immutable files, so a merge returns the new version of a table
and the caller publishes it. Every merge is one join on the key; winners among
repeated change keys are chosen by an explicit order with an aggregate over a
struct, never by ``dropDuplicates`` or ``first`` whose pick depends on
partitioning. Aggregates combine map-side, so a key that holds a large share
of the rows does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCH = "__matched"


def _struct_pick(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], greatest: bool
) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = df.select(
        *keys,
        F.struct(
            *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
            *[F.col(c) for c in cols],
        ).alias("__s"),
    )
    agg = F.max("__s") if greatest else F.min("__s")
    picked = ranked.groupBy(*keys).agg(agg.alias("__s"))
    return picked.select(*keys, *[F.col(f"__s.{c}").alias(c) for c in cols]).select(*df.columns)


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the smallest by ``order`` (nulls lowest); remaining columns break ties."""
    return _struct_pick(df, keys, order, greatest=False)


def last_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest); remaining columns break ties."""
    return _struct_pick(df, keys, order, greatest=True)


def insert_missing(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Insert rows whose key is not in ``target``; existing rows always win.

    Among change rows sharing a key the first by ``order`` is inserted.
    Applying the same rows twice gives the same table.
    """
    new = rows.select(*target.columns)
    if order is not None:
        new = first_by_key(new, keys, order)
    new = new.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite every column of known keys, nulls included.

    ``rows`` must hold one row per key.
    """
    rows = rows.select(*target.columns)
    kept = target.join(rows.select(*keys), list(keys), "left_anti")
    return kept.unionByName(rows)


def upsert_columns(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert new keys with their values; on known keys overwrite only ``update_cols``.

    Columns of the target missing from ``rows`` are null on inserted rows.
    ``rows`` must hold one row per key.
    """
    keys = list(keys)
    provided = [c for c in target.columns if c in rows.columns and c not in keys]
    r = rows.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in provided]).withColumn(
        "__in_rows", F.lit(True)
    )
    t = target.withColumn("__in_target", F.lit(True))
    joined = t.join(r, keys, "full_outer")
    in_target = F.col("__in_target").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(
                F.when(F.col("__in_rows").isNotNull(), F.col(f"__n_{c}"))
                .otherwise(F.col(c))
                .alias(c)
            )
        elif c in provided:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col(f"__n_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
) -> DataFrame:
    """Overwrite ``cols`` on every target row whose key matches a change; never insert.

    The target keeps its row count; its key need not be unique. ``changes``
    must hold one row per key (pick winners with ``last_by_key`` first). A
    null in a change overwrites the stored value.
    """
    keys = list(keys)
    ch = changes.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in cols]).withColumn(
        _MATCH, F.lit(True)
    )
    joined = target.join(ch, keys, "left")
    matched = F.col(_MATCH).isNotNull()
    out = [
        F.when(matched, F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def append_snapshot(history: DataFrame, rows: DataFrame, run_date, date_col: str = "fecha") -> DataFrame:
    """Stamp ``rows`` with ``run_date`` in ``date_col`` and append them to ``history``."""
    stamped = rows.withColumn(date_col, F.lit(run_date).cast("date"))
    return history.unionByName(stamped.select(*history.columns))


def preview_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Rows a merge would write: one row per key that is new, changed or gone.

    ``action`` is 'insert', 'update' or 'delete'; ``changed_columns`` lists the
    non-key columns that differ (null-safe), in table column order, every
    non-key column for inserts and deletes. Nothing is written.
    """
    keys = list(keys)
    cols = [c for c in after.columns if c not in keys]
    b = before.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in cols]).withColumn("__b", F.lit(True))
    a = after.select(*keys, *[F.col(c).alias(f"__a_{c}") for c in cols]).withColumn("__a", F.lit(True))
    j = b.join(a, keys, "full_outer")
    in_b, in_a = F.col("__b").isNotNull(), F.col("__a").isNotNull()
    differs = F.filter(
        F.array(
            *[
                F.when(~F.col(f"__b_{c}").eqNullSafe(F.col(f"__a_{c}")), F.lit(c))
                for c in cols
            ]
        ),
        lambda x: x.isNotNull(),
    )
    every = F.array(*[F.lit(c) for c in cols])
    action = (
        F.when(in_a & ~in_b, F.lit("insert"))
        .when(in_b & ~in_a, F.lit("delete"))
        .when(F.size(differs) > 0, F.lit("update"))
    )
    return (
        j.select(
            *keys,
            action.alias("action"),
            F.when(in_a & in_b, differs).otherwise(every).alias("changed_columns"),
        )
        .filter(F.col("action").isNotNull())
    )


def preview_keyless(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a keyless table a step would add ('insert') or remove ('delete'), with multiplicity."""
    added = after.exceptAll(before).withColumn("action", F.lit("insert"))
    removed = before.exceptAll(after).withColumn("action", F.lit("delete"))
    return added.unionByName(removed)
