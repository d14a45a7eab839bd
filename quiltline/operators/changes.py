"""Table changes as DataFrame jobs: conditional update and delete, merges,
schema evolution, generated columns and constraint checks.

Each function takes the table's current rows (and the changes) and returns
the table's next rows; a sink writes them. Merge semantics follow SQL: null
keys never match, the first true clause wins, and presence is tracked with
marker columns, never inferred from null keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltline.operators.joins import DEFAULT_BROADCAST_ROWS

SOURCE_PREFIX = "_src_"


def update_where(target: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``predicate`` is true; every
    right-hand side sees the old row. A null predicate leaves the row."""
    hit = F.coalesce(predicate, F.lit(False))
    return target.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c)
                           if c in assignments else F.col(c) for c in target.columns])


def delete_where(target: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Remove rows where ``predicate`` is true (null keeps the row); without a
    predicate the result is empty with the same columns."""
    if predicate is None:
        return target.filter(F.lit(False))
    return target.filter(~F.coalesce(predicate, F.lit(False)))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` per key."""
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_row")
    return df.groupBy(*keys).agg(best).select("_row.*")


def merge_join(target: DataFrame, source: DataFrame, keys: list[str],
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Target and source matched on ``keys``, with presence markers
    ``_in_target`` and ``_in_source``; source columns get a prefix. Null
    keys never match. The result is that of a full outer join.

    When the source is proven small it is broadcast: target rows meet it in a
    map-side left join (the target is never shuffled, so a key holding a
    large share of the target stays spread over the target's own tasks), and
    the source rows that matched nothing are added from a semi-join's keys,
    which are a subset of the source's. Otherwise both sides meet in a
    shuffled full outer join."""
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*[F.col(c).alias(SOURCE_PREFIX + c) for c in source.columns],
                      F.lit(True).alias("_in_source"))

    def on(left, right):
        cond = None
        for k in keys:
            part = left[k] == right[SOURCE_PREFIX + k]
            cond = part if cond is None else cond & part
        return cond

    if source.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        sb = F.broadcast(s)
        matched_rows = t.join(sb, on(t, sb), "left")
        hit_keys = (t.join(sb, on(t, sb), "left_semi")
                    .select(*[F.col(k).alias(SOURCE_PREFIX + k) for k in keys]).distinct())
        lonely = s.join(F.broadcast(hit_keys), [SOURCE_PREFIX + k for k in keys], "left_anti")
        joined = matched_rows.unionByName(lonely, allowMissingColumns=True)
    else:
        joined = t.join(s, on(t, s), "full")
    return (joined.withColumn("_in_target", F.coalesce("_in_target", F.lit(False)))
            .withColumn("_in_source", F.coalesce("_in_source", F.lit(False))))


def src(c: str) -> Column:
    return F.col(SOURCE_PREFIX + c)


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 matched_condition: Column | None, assignments: dict[str, Column],
                 inserts: dict[str, Column]) -> DataFrame:
    """Update matched rows where ``matched_condition`` holds (all target
    columns see the old row), insert unmatched source rows."""
    j = merge_join(target, source, keys)
    matched = F.col("_in_target") & F.col("_in_source")
    hit = matched & (F.coalesce(matched_condition, F.lit(False))
                     if matched_condition is not None else F.lit(True))
    kept = j.filter(F.col("_in_target")).select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in target.columns])
    added = j.filter(~F.col("_in_target") & F.col("_in_source")).select(*[
        inserts.get(c, F.lit(None)).cast(target.schema[c].dataType).alias(c)
        for c in target.columns])
    return kept.unionByName(added)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: list[str],
                      inserts: dict[str, Column]) -> DataFrame:
    """Append source rows whose key matches no target row; target rows are
    unchanged and repeats inside the source are kept."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    target_keys = target.select(*keys).filter(present).distinct()
    new = source.join(target_keys, keys, "left_anti")
    added = new.select(*[inserts.get(c, F.lit(None)).cast(target.schema[c].dataType).alias(c)
                         for c in target.columns])
    return target.unionByName(added)


def apply_labelled_changes(target: DataFrame, changes: DataFrame, key: str,
                           op_col: str, values: dict[str, Column],
                           broadcast: bool = False) -> DataFrame:
    """Apply one batch of labelled changes (at most one per key).

    Matched rows: ``update`` replaces the valued columns, ``delete`` removes
    the rows, ``insert`` leaves them. Unmatched changes: ``insert`` adds a
    row; ``update`` and ``delete`` are ignored.

    With ``broadcast`` (for a batch whose size the caller has checked) the
    target is never shuffled: it is joined map-side with the broadcast batch,
    and the keys the batch matched are found with a broadcast semi-join over
    the target's key column alone. Otherwise both sides meet in a full outer
    join.
    """
    cols = target.columns
    c = changes.select(*[F.col(x).alias(SOURCE_PREFIX + x) for x in changes.columns],
                       F.lit(True).alias("_in_source"))
    if broadcast:
        c = F.broadcast(c)
        j = target.join(c, target[key] == c[SOURCE_PREFIX + key], "left")
        in_s = F.coalesce("_in_source", F.lit(False))
        op = src(op_col)
        kept = (j.filter(~(in_s & (op == "delete")))
                .select(*[F.when(in_s & (op == "update"), values[x]).otherwise(F.col(x)).alias(x)
                          if x in values else F.col(x) for x in cols]))
        # The semi-join reuses the broadcast batch; the keys it matched are a
        # subset of the batch's keys, so broadcasting them is bounded too.
        matched = (target.join(c, target[key] == c[SOURCE_PREFIX + key], "left_semi")
                   .select(F.col(key).alias("_k")).distinct())
        new = (changes.filter(F.col(op_col) == "insert")
               .join(F.broadcast(matched), changes[key] == F.col("_k"), "left_anti"))
        new = new.select(*[F.col(x).alias(SOURCE_PREFIX + x) for x in changes.columns])
        added = new.select(*[(values[x] if x in values else src(x))
                             .cast(target.schema[x].dataType).alias(x) for x in cols])
        return kept.unionByName(added)
    t = target.withColumn("_in_target", F.lit(True))
    j = t.join(c, t[key] == c[SOURCE_PREFIX + key], "full")
    in_t = F.coalesce("_in_target", F.lit(False))
    in_s = F.coalesce("_in_source", F.lit(False))
    op = src(op_col)
    kept = (j.filter(in_t & ~(in_s & (op == "delete")))
            .select(*[F.when(in_s & (op == "update"), values[x]).otherwise(F.col(x)).alias(x)
                      if x in values else F.col(x) for x in cols]))
    added = (j.filter(~in_t & in_s & (op == "insert"))
             .select(*[(values[x] if x in values else src(x)).cast(target.schema[x].dataType).alias(x)
                       for x in cols]))
    return kept.unionByName(added)


def merge_evolve_schema(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert where the source carries columns the target lacks: matched
    target rows take all source values, unmatched source rows are inserted,
    other target rows get nulls in the new columns."""
    new_cols = [c for c in source.columns if c not in target.columns]
    out_cols = target.columns + new_cols
    types = {f.name: f.dataType for f in target.schema.fields}
    types.update({f.name: f.dataType for f in source.schema.fields if f.name in new_cols})
    j = merge_join(target, source, [key])
    in_s = F.col("_in_source")
    rows = j.select(*[
        (F.when(in_s, src(c)).otherwise(F.col(c)) if c in target.columns and c in source.columns
         else (src(c) if c in new_cols else F.col(c))).cast(types[c]).alias(c)
        for c in out_cols])
    return rows


def generated_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a generated column, or check a supplied one: a supplied value that
    differs from the computed one (null-safe) fails the load."""
    if name not in df.columns:
        return df.withColumn(name, expr)
    bad = df.filter(~F.col(name).eqNullSafe(expr)).limit(1).count()
    if bad:
        raise ValueError(f"supplied {name} differs from its generated value")
    return df.withColumn(name, expr)


def constraint_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Violations per rule, in one scan; a null rule result is a violation."""
    counts = df.agg(*[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name)
                      for name, rule in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, violations)")

