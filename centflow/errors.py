"""Exceptions that callers can catch and handle."""


class CentflowError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SettingsError(CentflowError):
    """A setting is missing or invalid."""


class MissingTableError(CentflowError):
    """A required table does not exist at the given location."""


class MissingColumnError(CentflowError):
    """A table is missing a required column."""


class ConcurrentWriteError(CentflowError):
    """Another run modified a table after this run opened it. The job is safe to retry."""


class ConstraintError(CentflowError):
    """A batch violates its table's constraints and was not written."""

    def __init__(self, table: str, rows: int, violations: dict[str, int]):
        self.violations = violations
        super().__init__(
            f"{table} refused a batch of {rows} rows ({_format_counts(violations)})"
        )


class NoUsableResponseError(CentflowError):
    """The landed responses contain no usable catalog or no usable rates."""


class UnpriceableOrdersError(CentflowError):
    """A transfer in fail mode found unpriceable orders and aborted without writing."""

    def __init__(self, pending: int, reasons: dict[str, int]):
        self.pending = pending
        self.reasons = reasons
        self.unpriceable = sum(reasons.values())
        super().__init__(
            f"{self.unpriceable} of {pending} pending orders have no price ({_format_counts(reasons)})"
        )


def _format_counts(counts: dict[str, int]) -> str:
    return ", ".join(f"{name}: {count}" for name, count in counts.items())
