"""Validate warehouse data against the source database's constraints and accepted values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import (
    ACCOUNT,
    ACCOUNT_TYPES,
    CURRENCY,
    CUSTOMERS,
    STATUS,
    TRANSACTION_TYPES,
    TRANSACTIONS,
    RawLogs,
    SourceTable,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import get_current_rows


class Rule(NamedTuple):
    """A column constraint and the SQL predicate that matches rows violating it."""

    column: str
    name: str
    broken_when: str


def not_null(*columns: str) -> list[Rule]:
    return [Rule(column, "not_null", f"{column} IS NULL") for column in columns]


def max_length(**limits: int) -> list[Rule]:
    return [
        Rule(column, "max_length", f"length({column}) > {limit}")
        for column, limit in limits.items()
    ]


# The NOT NULL, length and CHECK constraints of the source tables.
RULES = {
    CUSTOMERS: [
        *not_null("customer_id", "first_name", "last_name", "email"),
        *max_length(first_name=100, last_name=100, email=100),
    ],
    ACCOUNT: [
        *not_null("account_id", "customer_id", "account_type", "balance", "currency"),
        *max_length(account_type=50, currency=3),
        Rule("balance", "not_negative", "balance < 0"),
    ],
    TRANSACTIONS: [
        *not_null("transaction_id", "account_id", "run_type", "amount", "status"),
        *max_length(run_type=50, status=20),
        Rule("amount", "positive", "amount <= 0"),
    ],
}
DOMAINS = {
    ACCOUNT: {"account_type": ACCOUNT_TYPES, "currency": (CURRENCY,)},
    TRANSACTIONS: {"run_type": TRANSACTION_TYPES, "status": (STATUS,)},
}


def build_constraint_report(logs: RawLogs) -> DataFrame:
    """Count violations per rule in the change logs and in current rows. Each table is aggregated once."""
    return union_all(_check_rules(changes, table) for table, changes in logs.by_table())


def _check_rules(changes: DataFrame, table: SourceTable) -> DataFrame:
    rule_counts = [
        F.expr(f"""struct(
                '{rule.column}' AS column_name,
                '{rule.name}' AS rule,
                count_if(NOT is_latest) AS raw_rows,
                count_if(NOT is_latest AND {rule.broken_when}) AS raw_violations,
                count_if(is_latest) AS latest_rows,
                count_if(is_latest AND {rule.broken_when}) AS latest_violations)""")
        for rule in RULES[table]
    ]
    report = _union_log_with_latest(changes, table).agg(
        F.array(*rule_counts).alias("tallies")
    )
    return report.select(F.lit(table.raw_name).alias("table_name"), F.inline("tallies"))


def find_unknown_values(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return values outside their column's accepted set, with counts in the change log and in current rows."""
    domain_checks = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.when(~F.col(column).isin(*accepted_values), F.col(column)).alias(
                "found_value"
            ),
        )
        for column, accepted_values in DOMAINS[table].items()
    ]
    return (
        _union_log_with_latest(changes, table)
        .select(
            F.lit(table.raw_name).alias("table_name"),
            table.key,
            "is_latest",
            F.inline(F.array(*domain_checks)),
        )
        .where("found_value IS NOT NULL")
        .groupBy("table_name", "column_name", "found_value")
        .agg(
            F.count_if(~F.col("is_latest")).alias("raw_rows"),
            F.count_distinct(table.key).alias("distinct_ids"),
            F.count_if("is_latest").alias("latest_rows"),
        )
    )


def _union_log_with_latest(changes: DataFrame, table: SourceTable) -> DataFrame:
    latest = get_current_rows(changes, table).withColumn("is_latest", F.lit(True))
    return changes.withColumn("is_latest", F.lit(False)).unionByName(latest)


def find_orphans(logs: RawLogs) -> DataFrame:
    """Return current accounts and transactions whose foreign key has no match in the parent table's log."""

    def check_foreign_key(
        check_name: str, child: SourceTable, parent: SourceTable
    ) -> DataFrame:
        parent_keys = logs.of(parent).select(parent.key).distinct()
        parent_id = F.col(parent.key).cast(parent.raw_columns[parent.key])
        children = (
            get_current_rows(logs.of(child), child)
            .withColumn(parent.key, parent_id)
            .dropna(subset=parent.key)
        )
        return lookup_join(children, parent_keys, parent.key, "anti").select(
            F.lit(check_name).alias("check_name"),
            F.col(child.key).cast("string").alias("child_id"),
            F.col(parent.key).cast("string").alias("missing_id"),
            "event_time",
        )

    return check_foreign_key(
        "account_without_customer", ACCOUNT, CUSTOMERS
    ).unionByName(
        check_foreign_key("transaction_without_account", TRANSACTIONS, ACCOUNT)
    )


def with_quarantine_reasons(
    transactions: DataFrame, account_log: DataFrame
) -> DataFrame:
    """Add `reasons` to current transactions: a comma-separated list of violated rules, empty for valid rows."""
    accepted_types = ", ".join(f"'{name}'" for name in TRANSACTION_TYPES)
    rules = {
        "missing_value": "account_id IS NULL OR run_type IS NULL OR amount IS NULL OR status IS NULL",
        "amount_not_positive": "amount <= 0",
        "unknown_type": f"run_type NOT IN ({accepted_types})",
        "unknown_account": "account_id IS NOT NULL AND _is_known IS NULL",
        "transfer_without_target": "run_type = 'transfer' AND related_account_id IS NULL",
        "transfer_to_self": "run_type = 'transfer' AND related_account_id = account_id",
        "unexpected_target": "related_account_id IS NOT NULL AND NOT run_type <=> 'transfer'",
    }
    reasons = F.concat_ws(
        ",", *(F.when(F.expr(predicate), name) for name, predicate in rules.items())
    )
    account_ids = (
        account_log.select("account_id").distinct().withColumn("_is_known", F.lit(True))
    )
    return lookup_join(transactions, account_ids, "account_id").select(
        *transactions.columns, reasons.alias("reasons")
    )
