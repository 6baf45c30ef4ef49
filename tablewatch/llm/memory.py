"""What a Python worker remembers between texts, held to a number of bytes."""

from __future__ import annotations


class Memory:
    """Tables that share one limit; when they outgrow it, all are emptied and fill anew."""

    def __init__(self, limit: int):
        self.limit, self.used = limit, 0
        self.tables: list[dict] = []

    def share(self, table: dict) -> dict:
        """Let a table count towards the limit."""
        self.tables.append(table)
        return table

    def add(self, size: int) -> None:
        """Make room for an entry of about ``size`` bytes, before it is stored."""
        self.used += size
        if self.used > self.limit:
            self.clear()
            self.used = size

    def clear(self) -> None:
        """Empty all tables."""
        for table in self.tables:
            table.clear()
        self.used = 0
