"""Custom exceptions raised by jobs."""


class MissingInputError(LookupError):
    """Raised when a required table, directory, column or model does not exist."""


class DataQualityError(ValueError):
    """Raised when a data quality violation must fail the job."""
