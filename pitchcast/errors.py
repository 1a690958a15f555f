"""Job exceptions that are reported as an error message instead of a stack trace."""


class JobError(Exception):
    """Raised when a job cannot proceed with the given inputs."""


class MissingInputError(JobError, FileNotFoundError):
    """Raised when a table, model or encoder is missing or empty."""


class UnusableDataError(JobError, ValueError):
    """Raised when the data exists but cannot be imputed, split or used for training."""
