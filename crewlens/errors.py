"""Exceptions that abort a job before it publishes any output."""


class CheckFailed(RuntimeError):
    """A job's output failed validation and was not published."""


class AccessViolation(RuntimeError):
    """A table contains a column that its audience is not authorized to access."""


class NothingPublished(LookupError):
    """An output folder was read before any job finished writing to it."""


def require(condition: bool, message: str) -> None:
    """Raise `CheckFailed` with `message` if `condition` is false."""
    if not condition:
        raise CheckFailed(message)
