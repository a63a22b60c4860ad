"""User-facing exceptions for invalid or missing job inputs."""


class InputError(ValueError):
    """An input is invalid."""


class MissingInputError(InputError):
    """A required table or folder does not exist or was not completely written."""


class MissingColumnError(InputError):
    """A table is missing a required column."""
