"""Fault injection helpers that make jobs fail at specific points."""

from contextlib import contextmanager
from unittest.mock import patch

from ordermill.sources.warehouse import Table, VersionedTable


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_on_write(table: Table, after_writing: bool = False):
    """Raise ``SimulatedCrash`` just before any version of ``table`` is written, or just after if ``after_writing``."""
    original_write = VersionedTable.write

    def write_or_crash(self, *args, **kwargs):
        if self.table != table or after_writing:
            original_write(self, *args, **kwargs)
        if self.table == table:
            raise SimulatedCrash(table.name)

    with patch.object(VersionedTable, "write", write_or_crash):
        yield
