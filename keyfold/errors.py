"""Exceptions raised by keyfold jobs."""


class DeclarationError(ValueError):
    """A stream's declaration does not define a valid final table."""


class MissingKeyError(RuntimeError):
    """Pending records lack a valid primary key, so the merge was aborted without changes."""

    # Message for a failed primary key check, shared by errors and reports.
    TEMPLATE = "Raw table has %d rows missing a primary key"

    def __init__(self, stream: str, count: int):
        super().__init__(f"{stream}: {self.TEMPLATE % count}")
        self.stream = stream
        self.count = count


class RunStopped(RuntimeError):
    """A merge was cancelled before it finished. Rerunning it completes the work."""


class WriteConflictError(RuntimeError):
    """A write conflicted with a concurrent change to the table."""


class IncompleteRawError(RuntimeError):
    """The raw table no longer has a record for every live row, so rebuilding from it would lose rows."""
