"""Exceptions that callers are expected to handle."""


class NoTrainingData(ValueError):
    """Raised when there are no valid rows to fit a model on."""


class ResultTooLargeError(ValueError):
    """Raised when a result that must fit in local memory exceeds its row limit."""
