"""Exceptions raised when a job encounters invalid or missing data."""

from collections.abc import Iterable, Mapping


class DataError(Exception):
    """Base class for job failures caused by the data rather than by a bug."""


class MissingColumnsError(DataError):
    """A table is missing columns declared in its schema or contract."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.table = table
        self.columns = list(columns)
        super().__init__(f"{table} lacks the columns {', '.join(self.columns)}")


class ContractViolationError(DataError):
    """Rows failed validation. ``counts`` maps each (table, rule) to its number of failing rows."""

    def __init__(self, counts: Mapping[tuple[str, str], int]):
        self.counts = dict(sorted(counts.items()))
        lines = [
            f"  {table}: {rule} ({n} rows)" for (table, rule), n in self.counts.items()
        ]
        super().__init__("\n".join(["rows break their rules:", *lines]))


class FailedRequestsError(DataError):
    """One or more URLs have no usable response."""

    def __init__(self, n_urls: int, example: str):
        self.n_urls = n_urls
        self.example = example
        super().__init__(f"{n_urls} urls have no usable response, such as {example}")
