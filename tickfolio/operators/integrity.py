"""The constraints of the stored tables, as jobs: Parquet enforces none by itself.

The rules come from each table's ``TableSpec``. Requests are rows with the table's columns and a
``request_id`` that gives their order.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.functions.ratios import total
from tickfolio.operators.ordering import with_rank
from tickfolio.operators.skew import HotKeys, salted_join, union_all
from tickfolio.schemas import (
    AMOUNT_TYPE,
    AMOUNT_LIMIT,
    ASSETS,
    MANAGERS,
    PORTFOLIO_HOLDINGS,
    PORTFOLIOS,
    STORED_TABLES,
    TableSpec,
)
from tickfolio.workspace import materialize

INSERTED = "inserted"
DELETED = "deleted"
IMPORTED = "imported"

# The tables that staged requests may insert into, and delete from.
INSERT_TARGETS = (MANAGERS, PORTFOLIOS, ASSETS, PORTFOLIO_HOLDINGS)
DELETE_TARGETS = (MANAGERS, PORTFOLIOS, ASSETS)

_NEVER_DELETED = 2**63 - 1


def staged_requests(staged_rows: DataFrame, kind: str, spec: TableSpec) -> DataFrame:
    """The requests of one kind, ``insert`` or ``delete``, for one table."""
    wanted = (F.col("request_kind") == kind) & (F.col("target_table") == spec.name)
    return staged_rows.filter(wanted).select(
        "request_id", "target_table", *spec.columns
    )


def _row_rules(
    spec: TableSpec, is_stored: bool = False
) -> Iterator[tuple[str, str, Column]]:
    """Each rule's column, name and the condition that breaks it. Only ``not_null`` fails on null."""
    for name in (*spec.required, *(spec.defaulted if is_stored else ())):
        yield name, "not_null", F.col(name).isNull()
    for name, limit in spec.max_length.items():
        yield name, "length", F.length(name) > limit
    for name, values in spec.allowed.items():
        yield name, "allowed", ~F.col(name).isin(*values)
    for name in spec.percentages:
        yield name, "range", ~F.col(name).between(0, 100)
    for name in (field.name for field in spec.schema if field.dataType == AMOUNT_TYPE):
        too_low = (
            F.col(name) < 0
            if name in spec.non_negative
            else F.col(name) <= -AMOUNT_LIMIT
        )
        yield name, "range", too_low | (F.col(name) >= AMOUNT_LIMIT)


def check_row_rules(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Repeat each row once per rule that it breaks, with the ``column_name`` and the ``rule``."""
    violations = (
        F.when(
            is_broken,
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for column, rule, is_broken in _row_rules(spec)
    )
    return rows.select("*", F.inline(F.array_compact(F.array(*violations))))


def check_unique_keys(
    requests: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The requests whose key is stored, or claimed by an earlier request. Null keys never clash.

    Adds ``clash``, which is ``stored`` or ``staged``, and the key's ``first_request_id``.
    """
    whole_key = F.struct(*key).alias("key")
    keyed = requests.dropna(subset=list(key)).select("*", whole_key)
    contested = (
        keyed.select("key", "request_id")
        .unionByName(stored.select(whole_key), allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.bool_or(F.col("request_id").isNull()).alias("is_stored"),
            F.count("*").alias("claims"),
        )
        .filter(F.col("first_request_id").isNotNull() & (F.col("claims") > 1))
    )
    clash = F.when(F.col("is_stored"), "stored").otherwise("staged")
    return (
        salted_join(keyed, contested, "key", spread_by="request_id")
        .filter(F.col("is_stored") | (F.col("request_id") > F.col("first_request_id")))
        .select(*requests.columns, clash.alias("clash"), "first_request_id")
    )


def check_foreign_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Each ``missing_id`` that children point to but no parent has, with its ``row_count``. Null passes."""
    used = (
        children.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return used.join(parents, key, "left_anti").select(
        F.lit(key).alias("column_name"), F.col(key).alias("missing_id"), "row_count"
    )


def audit_table(spec: TableSpec, tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many stored rows break each constraint of a table: ``column_name``, ``rule`` and ``violations``.

    Of several rows with one key, all but the first count.
    """
    rows = tables[spec.name]

    def finding(column: str, rule: str, violations: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            violations.alias("violations"),
        )

    rules = _row_rules(spec, is_stored=True)
    row_findings = (
        finding(column, rule, F.count_if(is_broken))
        for column, rule, is_broken in rules
    )
    findings = [rows.agg(F.explode(F.array(*row_findings)))]
    for key in spec.keys:
        repeats = rows.dropna(subset=list(key)).groupBy(*key).count()
        findings.append(
            repeats.agg(finding(",".join(key), "unique", total(F.col("count") - 1)))
        )
    for parent in spec.parents:
        orphans = check_foreign_keys(rows, tables[parent.name], parent.generated_id)
        findings.append(
            orphans.agg(finding(parent.generated_id, "foreign_key", total("row_count")))
        )
    return union_all(found.toDF("finding") for found in findings).select("finding.*")


def _with_membership(
    rows: DataFrame, members: DataFrame, key: str, name: str, spread_by: str
) -> DataFrame:
    """Add the boolean ``name``: whether the row's key is among ``members``, where it is unique."""
    marked = salted_join(
        rows, members.select(key, F.lit(True).alias(name)), key, spread_by, "left"
    )
    return marked.select(*rows.columns, F.col(name).isNotNull().alias(name))


def _has_bad_value(spec: TableSpec, is_stored: bool = False) -> Column:
    return reduce(or_, (is_broken for _, _, is_broken in _row_rules(spec, is_stored)))


def _reject_duplicates(
    rows: DataFrame, key: Sequence[str], order: str, accepted: str, refusal: str
) -> DataFrame:
    """Of the rows whose ``outcome`` is ``accepted``, refuse all but the first of each key."""
    is_accepted = F.col("outcome") == accepted
    firsts = (
        rows.filter(is_accepted)
        .groupBy(*key)
        .agg(F.min(order).alias(order), F.lit(True).alias("is_first"))
    )
    outcome = F.when(is_accepted & F.col("is_first").isNull(), refusal).otherwise(
        F.col("outcome")
    )
    return (
        rows.join(firsts.drop(*key), order, "left")
        .withColumn("outcome", outcome)
        .select(*rows.columns)
    )


def with_deletion_times(
    tables: Mapping[str, DataFrame], staged_rows: DataFrame
) -> dict[str, DataFrame]:
    """Give managers, portfolios and assets ``deleted_by``: the first request that deletes the row or its parent."""
    timed: dict[str, DataFrame] = {}
    for spec in DELETE_TARGETS:
        deletes = staged_requests(staged_rows, "delete", spec).groupBy(
            spec.generated_id
        )
        rows = tables[spec.name].join(
            deletes.agg(F.min("request_id").alias("deleted_by")),
            spec.generated_id,
            "left",
        )
        for parent in spec.parents:
            gone = (
                timed[parent.name]
                .select(parent.generated_id, F.col("deleted_by").alias("with_parent"))
                .dropna()
            )
            rows = salted_join(
                rows, gone, parent.generated_id, spec.generated_id, "left"
            )
            rows = rows.withColumn(
                "deleted_by", F.least("deleted_by", "with_parent")
            ).drop("with_parent")
        timed[spec.name] = rows
    return timed


def screen_deletes(requests: DataFrame, spec: TableSpec, timed: DataFrame) -> DataFrame:
    """Add each request's ``outcome``, deleted or not_found, given its table ``with_deletion_times``."""
    key = ["request_id", spec.generated_id]
    effective = timed.withColumnRenamed("deleted_by", "request_id").select(
        *key, F.lit(DELETED).alias("outcome")
    )
    return requests.join(effective, key, "left").fillna({"outcome": "not_found"})


def screen_inserts(
    requests: DataFrame, spec: TableSpec, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each request's ``outcome``: bad_value, missing_parent, duplicate_key or inserted.

    ``tables`` holds the table and its parents as stored. A row with a ``deleted_by`` counts only for
    earlier requests. Of several sound requests for one free key, the first is inserted.
    """

    def with_presence(
        rows: DataFrame, stored: DataFrame, key: Sequence[str], name: str
    ) -> DataFrame:
        deleted_by = (
            F.col("deleted_by") if "deleted_by" in stored.columns else F.lit(None)
        )
        until = stored.groupBy(*key).agg(
            F.max(F.coalesce(deleted_by, F.lit(_NEVER_DELETED))).alias("until")
        )
        joined = HotKeys.find(requests, key[0]).join(
            rows, until, "request_id", "left", also_on=key[1:]
        )
        return joined.withColumn(
            name, F.coalesce(F.col("request_id") <= F.col("until"), F.lit(False))
        ).drop("until")

    outcome = F.when(_has_bad_value(spec), "bad_value")
    checked = requests
    for parent in spec.parents:
        checked = with_presence(
            checked, tables[parent.name], [parent.generated_id], f"in_{parent.name}"
        )
        outcome = outcome.when(~F.col(f"in_{parent.name}"), "missing_parent")
    if spec.unique:
        checked = with_presence(checked, tables[spec.name], spec.unique, "is_taken")
        outcome = outcome.when(F.col("is_taken"), "duplicate_key")
    checked = checked.select(
        *requests.columns, outcome.otherwise(INSERTED).alias("outcome")
    )
    if not spec.unique:
        return checked
    return _reject_duplicates(
        checked, spec.unique, "request_id", INSERTED, "duplicate_key"
    )


def screen_imports(
    rows: DataFrame, spec: TableSpec, imported: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the ``outcome`` of whole rows with ids of their own, given the ``imported`` rows of their parents.

    It is bad_value, missing_parent, duplicate_key, duplicate_ticker or imported. The lowest ``row_id`` has a key.
    """
    outcome = F.when(_has_bad_value(spec, is_stored=True), "bad_value")
    checked = rows
    for parent in spec.parents:
        checked = _with_membership(
            checked,
            imported[parent.name],
            parent.generated_id,
            f"in_{parent.name}",
            "row_id",
        )
        outcome = outcome.when(~F.col(f"in_{parent.name}"), "missing_parent")
    checked = checked.select(
        *rows.columns, outcome.otherwise(IMPORTED).alias("outcome")
    )
    for key in spec.keys:
        refusal = (
            "duplicate_key" if key == spec.keys[0] else f"duplicate_{'_'.join(key)}"
        )
        checked = _reject_duplicates(checked, key, "row_id", IMPORTED, refusal)
    return checked


def assign_ids(
    accepted: DataFrame, spec: TableSpec, highest_id: int, run_time: datetime
) -> DataFrame:
    """Number accepted requests in their order, after the ``highest_id`` ever given, and default ``created_at``."""
    numbered = with_rank(
        accepted, ["target_table"], F.col("request_id"), "request_id", "place"
    )
    defaults = {
        spec.generated_id: F.col("place") + highest_id,
        "created_at": F.coalesce("created_at", F.lit(run_time)),
    }
    return numbered.withColumns(defaults).drop("place")


def cascade_delete(
    tables: Mapping[str, DataFrame], deleted_ids: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Give every stored table ``is_deleted``: its row is named in ``deleted_ids``, or depends on one that goes.

    ``deleted_ids`` maps a table's name to rows with its id column. Unknown ids have no effect.
    """
    parent_names = {parent.name for spec in STORED_TABLES for parent in spec.parents}
    marked: dict[str, DataFrame] = {}
    lost_ids: dict[str, DataFrame] = {}
    for spec in STORED_TABLES:
        causes = {parent.generated_id: lost_ids[parent.name] for parent in spec.parents}
        if spec.name in deleted_ids:
            causes[spec.generated_id] = (
                deleted_ids[spec.name].select(spec.generated_id).distinct()
            )
        rows = tables[spec.name]
        for key, ids in causes.items():
            spread_by = next(name for name in spec.columns if name != key)
            rows = _with_membership(rows, ids, key, f"lost_{key}", spread_by)
        is_deleted = reduce(or_, (F.col(f"lost_{key}") for key in causes), F.lit(False))
        marked[spec.name] = rows.select(*spec.columns, is_deleted.alias("is_deleted"))
        if spec.name in parent_names:
            lost_ids[spec.name] = materialize(
                marked[spec.name].filter("is_deleted").select(spec.generated_id)
            )
    return marked
