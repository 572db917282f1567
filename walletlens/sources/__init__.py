"""Typed readers for the payment warehouse and helpers for shared storage."""

from walletlens.sources.payments import (
    EXPORT_YEARS,
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
    SCENARIO_SCHEMA,
    STATUS_SCHEMA,
    PaymentTables,
    load_tables,
    read_payments,
    read_scenarios,
    read_statuses,
)
from walletlens.sources.storage import checkpoint_root, materialize, output_root

__all__ = [
    "EXPORT_YEARS",
    "PAYMENT_COLUMNS",
    "PAYMENT_SCHEMA",
    "SCENARIO_SCHEMA",
    "STATUS_SCHEMA",
    "PaymentTables",
    "checkpoint_root",
    "load_tables",
    "materialize",
    "output_root",
    "read_payments",
    "read_scenarios",
    "read_statuses",
]
