"""Exceptions that abort a job. A step that raises one has not published any results."""


class PanelmillError(Exception):
    """Base class for all panelmill errors."""


class FeedError(PanelmillError):
    """The feed is missing, or its header lacks a required column."""


class EmptyLoadError(PanelmillError):
    """A load contained no valid rows."""


class ConstraintError(PanelmillError):
    """Rows violate table constraints and the job is configured to fail instead of quarantining them."""


class NotStagedError(PanelmillError):
    """Metrics were requested for a month whose raw rows have changed since it was staged."""


class PublishConflictError(PanelmillError):
    """Another job published to the warehouse after this one opened it."""


class NotEnoughHistoryError(PanelmillError):
    """Predictions were requested, but the reports span too few days to fit the model."""


class JobStoppedError(PanelmillError):
    """A job received a stop request and aborted the month in progress."""
