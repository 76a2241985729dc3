"""Exceptions raised for invalid job inputs."""


class InputError(ValueError):
    """Raised when a job's input is invalid; the message gives the reason."""


class MissingColumnError(InputError):
    """Raised when an input is missing a required column."""


class MissingClassError(InputError):
    """Raised when the training data does not contain both classes."""


class UnknownKeyError(InputError):
    """Raised when the requested user or series is not found in the input."""
