"""Exception types that callers may want to handle separately."""


class SchemaError(ValueError):
    """A table is missing a required column."""


class DirtyDataError(ValueError):
    """A job in strict mode found missing values, infinite values or invalid labels."""


class FitError(ValueError):
    """The requested model cannot be fitted, for example because the data contains only one class."""


class ConvergenceError(FitError):
    """A solver reached its iteration limit before converging."""
