"""Warehouse maintenance: compact versioned tables and sync tables to a database."""

from ordermill.sources.catalog import TABLES
from ordermill.sources.relational import Database
from ordermill.sources.warehouse import Table, Warehouse


def compact_tables(warehouse: Warehouse) -> None:
    """Snapshot every versioned table to keep reads fast. Safe to run while streams are active."""
    for table in TABLES.values():
        if table.versioned:
            warehouse.versioned(table).compact()


def write_warehouse(warehouse: Warehouse, table: Table, database: Database) -> None:
    """Atomically sync a warehouse table to the relational database, writing only the differences."""
    target = database.table(table)
    database.apply([(target, target.differences(warehouse.read(table)))])
