"""Non-retryable errors, which jobs report immediately."""

from collections.abc import Mapping


def summarize_error(error: BaseException) -> str:
    """Return the error type and the first line of its message, for use in a job status."""
    return f"{type(error).__name__}: {error}".splitlines()[0]


class JobError(Exception):
    """Invalid input or configuration. ``figures`` holds the metrics collected before failure."""

    def __init__(self, message: str, figures: Mapping[str, int] | None = None):
        super().__init__(message)
        self.figures = dict(figures or {})


class MissingColumnsError(JobError):
    """A source is missing required columns."""


class MissingLayerError(JobError):
    """The map has no usable layer with the requested name."""


class NoClustersError(JobError):
    """Clients and sectors exist, but client density is too low to form any cluster."""
