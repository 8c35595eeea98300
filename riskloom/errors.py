"""Exceptions raised when a job receives invalid input or configuration."""


class RiskloomError(Exception):
    """Base class for riskloom errors."""


class ConfigurationError(RiskloomError):
    """A required setting is missing or out of range."""


class MissingInputError(RiskloomError):
    """An input table does not exist."""


class MissingColumnsError(RiskloomError):
    """An input is missing a required column."""


class BundleError(RiskloomError):
    """A model bundle is missing, incomplete, in an unknown format, or would be overwritten."""


class TrainingError(RiskloomError):
    """There is not enough labelled data to fit a model."""
