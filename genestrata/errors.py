"""Exception types that callers are expected to handle separately."""


class MissingInputError(FileNotFoundError):
    """Raised when a raw input directory or stored table is missing or has no usable files."""


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


class EmptyResultError(ValueError):
    """Raised in strict mode when a file or table has no rows left after cleaning."""
