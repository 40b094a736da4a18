"""Keyed table maintenance as pure functions ``(target, changes) -> new target``.

Parquet has no ``MERGE``; each operator returns the whole new table, which the
caller writes to a new location (a table may not be overwritten while it is
being read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.keys import assign_keys, max_key


def upsert(
    target: DataFrame,
    source: DataFrame,
    natural_key: str,
    surrogate_key: str,
    attributes: Sequence[str],
    now: Column,
    created_col: str = "createdtm",
    changed_col: str = "changedtm",
) -> DataFrame:
    """Type 1 dimension upsert.

    Matched keys keep their surrogate key and creation time, take every
    attribute of the source (nulls overwrite values) and are stamped changed
    at ``now`` even when nothing differs. New keys get surrogate keys above
    the current maximum in natural-key order, creation time ``now`` and a
    null change time. Nothing is deleted. ``source`` must hold one row per key.
    """
    src = source.select(
        F.col(natural_key),
        *[F.col(a).alias(f"_src_{a}") for a in attributes],
        F.lit(True).alias("_in_src"),
    )
    tgt = target.withColumn("_in_tgt", F.lit(True))
    joined = tgt.join(src, natural_key, "full_outer")
    kept = joined.filter(F.col("_in_tgt")).select(
        F.col(surrogate_key),
        F.col(natural_key),
        *[
            F.when(F.col("_in_src"), F.col(f"_src_{a}")).otherwise(F.col(a)).alias(a)
            for a in attributes
        ],
        F.col(created_col),
        F.when(F.col("_in_src"), now.cast("timestamp_ntz"))
        .otherwise(F.col(changed_col))
        .alias(changed_col),
    )
    fresh = joined.filter(F.col("_in_tgt").isNull()).select(
        F.col(natural_key), *[F.col(f"_src_{a}").alias(a) for a in attributes]
    )
    fresh = assign_keys(fresh, [natural_key], surrogate_key, start=max_key(target, surrogate_key))
    fresh = fresh.select(
        surrogate_key,
        natural_key,
        *attributes,
        now.cast("timestamp_ntz").alias(created_col),
        F.lit(None).cast("timestamp_ntz").alias(changed_col),
    )
    return kept.unionByName(fresh)


def update_from(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` of target rows matched by ``keys``, nulls included; insert nothing.

    Columns missing from the target are added as null on unmatched rows.
    """
    ch = changes.select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_matched")
    )
    joined = target.join(ch, list(keys), "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    for c in columns:
        if c not in target.columns:
            out.append(F.col(f"_new_{c}").alias(c))
    return joined.select(*out)


def get_or_create(entities: DataFrame, names: DataFrame, id_col: str, name_col: str,
                  order: Sequence[str]) -> DataFrame:
    """Entities after resolving ``names`` by exact match and creating the missing ones.

    ``names`` holds ``name_col`` and the ``order`` columns; each missing name is
    created once, numbered above the greatest existing id in the order of its
    first row.
    """
    first = names.groupBy(name_col).agg(F.min(F.struct(*order)).alias("_first"))
    missing = first.join(entities.select(name_col), name_col, "left_anti")
    missing = missing.select(name_col, *[F.col(f"_first.{c}").alias(c) for c in order])
    created = assign_keys(missing, [*order, name_col], id_col, start=max_key(entities, id_col))
    return entities.unionByName(created.select(id_col, name_col))


def constraint_violations(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[Sequence[str]] = (),
    max_len: dict[str, int] | None = None,
) -> dict[str, int]:
    """Count rows breaking NOT NULL, length and UNIQUE rules, in one pass per rule kind.

    Returns a mapping ``rule -> violating rows``, only for rules that fail.
    """
    checks = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null]
    for c, n in (max_len or {}).items():
        checks.append(F.count_if(F.length(F.col(c)) > n).alias(f"max_len:{c}<={n}"))
    found: dict[str, int] = {}
    if checks:
        row = df.agg(*checks).first()
        found.update({k: int(v) for k, v in row.asDict().items() if v})
    for cols in unique:
        dup = df.groupBy(*cols).count().filter(F.col("count") > 1).agg(F.sum("count").alias("n")).first()
        if dup is not None and dup["n"]:
            found[f"unique:{','.join(cols)}"] = int(dup["n"])
    return found


class ConstraintError(ValueError):
    """A load was refused because its rows break the target's rules."""


def require_valid(df: DataFrame, **rules) -> None:
    """Raise ``ConstraintError`` when ``constraint_violations`` finds anything."""
    bad = constraint_violations(df, **rules)
    if bad:
        raise ConstraintError(f"rows break table rules: {bad}")
