"""Audits of the source tables against their declared constraints.

Files carry no constraints, and the joins of the analytics are only right
when keys and references hold, so each declared rule becomes a counter:
not-null, primary key, unique email, foreign keys, positive values, the
order-status domain and declared text lengths. Counters of one table are
computed together in one aggregation over one scan. Reference checks
first reduce the child column to its distinct values with their row
counts (combined map side, so a hot key costs one row per task) and only
then meet the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import char_len
from orderlens.operators.dedup import distinct_rows
from orderlens.schemas import SOURCE_TABLES, TableSpec


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _unpivot_one_row(one_row: DataFrame, entries: list[tuple[dict[str, Column], str]]) -> DataFrame:
    """Turn named counters of a one-row aggregate into rows.

    ``entries`` pairs the literal columns of each output row with the name
    of its counter column in ``one_row``.
    """
    structs = [F.struct(*[v.alias(k) for k, v in lits.items()],
                        F.col(counter).cast("bigint").alias("violations"))
               for lits, counter in entries]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _null_count(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def _nonpositive_count(c: str) -> Column:
    return F.count_if(F.col(c) <= F.lit(0))


def _too_long_count(c: str, n: int) -> Column:
    return F.count_if(char_len(c) > F.lit(n))


def _outside_domain(c: str, values: tuple[str, ...]) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*values)


def audit_not_null(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """Rows with a null in each declared not-null column, counted as stored."""
    parts = []
    for name, spec in specs.items():
        if not spec.not_null:
            continue
        one = tables[name].agg(*[_null_count(c).alias(f"n_{c}") for c in spec.not_null])
        parts.append(_unpivot_one_row(one, [
            ({"table_name": F.lit(name), "column_name": F.lit(c)}, f"n_{c}")
            for c in spec.not_null]))
    return _union(parts).select("table_name", "column_name", "violations")


def audit_primary_key(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """Per table: rows, distinct non-null keys, null keys and surplus rows."""
    parts = []
    for name, spec in specs.items():
        k = F.col(spec.key)
        parts.append(tables[name].agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_distinct(k).alias("distinct_keys"),
            F.count_if(k.isNull()).alias("null_keys"))
            .select(F.lit(name).alias("table_name"), F.lit(spec.key).alias("column_name"),
                    "total_rows", "distinct_keys", "null_keys",
                    (F.col("total_rows") - F.col("distinct_keys")).alias("violations")))
    return _union(parts)


def shared_values(df: DataFrame, value: str, owner: str) -> DataFrame:
    """Non-null ``value``s held by two or more distinct ``owner``s, with the
    number of owners.

    Grouping on (value, owner) first collapses repeats inside map tasks,
    so one very common value does not overload a reducer.
    """
    pairs = df.where(F.col(value).isNotNull()).select(value, owner).distinct()
    return (pairs.groupBy(value).agg(F.count(owner).alias("owners"))
            .where(F.col("owners") >= F.lit(2)))


def audit_unique_email(customers: DataFrame) -> DataFrame:
    """Email addresses held by more than one customer, compared exactly."""
    return shared_values(customers, "email", "customer_id").withColumnRenamed("owners", "customers")


def audit_unique(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """Per column declared unique: non-null rows minus distinct values, rows
    as stored (so an exact repeat counts too)."""
    parts = []
    for name, spec in specs.items():
        for c in spec.unique:
            parts.append(tables[name].agg(
                (F.count(F.col(c)) - F.count_distinct(F.col(c))).alias("violations"))
                .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "violations"))
    return _union(parts)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` with the rows holding each."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null ``column`` values of ``child`` that no parent row
    holds, with the child rows holding each (as stored)."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return value_counts(child, column).join(keys, column, "left_anti")


def foreign_key_specs(specs=SOURCE_TABLES):
    for name, spec in specs.items():
        for fk in spec.foreign_keys:
            yield name, fk


def audit_foreign_key(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """Per declared reference: dangling child rows and distinct dangling values."""
    parts = []
    for name, fk in foreign_key_specs(specs):
        orphans = orphan_values(tables[name], fk.column, tables[fk.parent_table], fk.parent_column)
        parts.append(orphans.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"))
            .select(F.lit(name).alias("child_table"), F.lit(fk.column).alias("child_column"),
                    F.lit(fk.parent_table).alias("parent_table"), "orphan_rows", "orphan_values"))
    return _union(parts)


def audit_positive(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """Non-null values at most zero in each column declared positive."""
    parts = []
    for name, spec in specs.items():
        if not spec.positive:
            continue
        one = tables[name].agg(*[_nonpositive_count(c).alias(f"p_{c}") for c in spec.positive])
        parts.append(_unpivot_one_row(one, [
            ({"table_name": F.lit(name), "column_name": F.lit(c)}, f"p_{c}") for c in spec.positive]))
    return _union(parts).select("table_name", "column_name", "violations")


def audit_status_domain(orders: DataFrame, column: str = "status",
                        values: tuple[str, ...] | None = None) -> DataFrame:
    """Each non-null value outside the allowed domain, with its row count."""
    allowed = values or SOURCE_TABLES["customer_orders"].domains[column]
    return (orders.where(_outside_domain(column, allowed)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")))


def audit_type_bounds(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Per bounded text column: its declared length and the values longer."""
    parts = []
    for name, spec in specs.items():
        if not spec.max_lengths:
            continue
        one = tables[name].agg(*[_too_long_count(c, n).alias(f"l_{c}")
                                 for c, n in spec.max_lengths.items()])
        parts.append(_unpivot_one_row(one, [
            ({"table_name": F.lit(name), "column_name": F.lit(c), "max_length": F.lit(n)}, f"l_{c}")
            for c, n in spec.max_lengths.items()]))
    return _union(parts).select("table_name", "column_name", "max_length", "violations")


def source_audit(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """The full data-quality report over the source tables.

    One row per ``(table_name, check_name)`` where the check name is
    ``rule:column``; all counts are over rows as stored.
    """
    parts = []
    for name, spec in specs.items():
        df = tables[name]
        counters: list[tuple[str, Column]] = []
        counters += [(f"not_null:{c}", _null_count(c)) for c in spec.not_null]
        counters.append((f"primary_key:{spec.key}",
                         F.count(F.lit(1)) - F.count_distinct(F.col(spec.key))))
        counters += [(f"unique:{c}", F.count(F.col(c)) - F.count_distinct(F.col(c))) for c in spec.unique]
        counters += [(f"positive:{c}", _nonpositive_count(c)) for c in spec.positive]
        counters += [(f"domain:{c}", F.count_if(_outside_domain(c, vals)))
                     for c, vals in spec.domains.items()]
        counters += [(f"length:{c}", _too_long_count(c, n)) for c, n in spec.max_lengths.items()]
        one = df.agg(*[expr.alias(f"k{i}") for i, (_, expr) in enumerate(counters)])
        parts.append(_unpivot_one_row(one, [
            ({"table_name": F.lit(name), "check_name": F.lit(check)}, f"k{i}")
            for i, (check, _) in enumerate(counters)]))
    for name, fk in foreign_key_specs(specs):
        orphans = orphan_values(tables[name], fk.column, tables[fk.parent_table], fk.parent_column)
        parts.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit(f"foreign_key:{fk.column}").alias("check_name"), "violations"))
    return (_union(parts).select("table_name", "check_name", "violations")
            .withColumn("passed", F.col("violations") == F.lit(0)))


def _row_rules(df: DataFrame, spec: TableSpec, flags: dict[str, Column]) -> Column:
    rules: list[Column] = []
    rules += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.not_null]
    rules += [F.when(F.col(c) <= F.lit(0), F.lit(f"positive:{c}")) for c in spec.positive]
    rules += [F.when(_outside_domain(c, vals), F.lit(f"domain:{c}")) for c, vals in spec.domains.items()]
    rules += [F.when(cond, F.lit(rule)) for rule, cond in flags.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))


# Column lengths checked when rows are quarantined (the status length is
# covered by its domain rule).
QUARANTINE_LENGTHS = {
    "customers": {"customer_name": 100, "email": 150, "city": 50},
    "products": {"product_name": 150, "category": 50},
}


def flag_rows(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Distinct rows of each table with ``rules``: the sorted names of the
    declared rules the row breaks (empty when it breaks none)."""
    out = {}
    for name, spec in specs.items():
        df = distinct_rows(tables[name])
        flags: dict[str, Column] = {}
        for c, n in QUARANTINE_LENGTHS.get(name, {}).items():
            flags[f"length:{c}"] = char_len(c) > F.lit(n)
        for c in spec.unique:
            shared = shared_values(df, c, spec.key).select(c, F.lit(True).alias(f"_shared_{c}"))
            df = df.join(shared, c, "left")
            flags[f"unique:{c}"] = F.coalesce(F.col(f"_shared_{c}"), F.lit(False))
        for child, fk in foreign_key_specs({name: spec}):
            orphans = orphan_values(tables[name], fk.column, tables[fk.parent_table], fk.parent_column) \
                .select(fk.column, F.lit(True).alias(f"_orphan_{fk.column}"))
            df = df.join(orphans, fk.column, "left")
            flags[f"foreign_key:{fk.column}"] = F.coalesce(F.col(f"_orphan_{fk.column}"), F.lit(False))
        out[name] = df.select(*spec.columns, _row_rules(df, spec, flags).alias("rules"))
    return out


def quarantined_rows(flagged: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """``(table_name, row_key, rules)`` for every distinct row breaking a rule."""
    return _union([
        df.where(F.size("rules") > F.lit(0))
          .select(F.lit(name).alias("table_name"), F.col(specs[name].key).cast("bigint").alias("row_key"),
                  "rules")
        for name, df in flagged.items()])


def clean_rows(flagged: dict[str, DataFrame], specs=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Distinct rows of each table that break no rule, in declared columns."""
    return {name: df.where(F.size("rules") == F.lit(0)).select(*specs[name].columns)
            for name, df in flagged.items()}
