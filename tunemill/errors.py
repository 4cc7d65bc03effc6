"""Exceptions for expected job failures."""


class TunemillError(Exception):
    """Base class for all Tunemill errors."""


class SettingsError(TunemillError):
    """A required setting is missing or invalid."""


class SourceError(TunemillError):
    """An input is missing, empty or unreadable."""


class DataQualityError(TunemillError):
    """A value failed a strict data quality check."""


class PublishError(TunemillError):
    """The expected rows cannot be written to a target exactly as they are."""


class StageError(TunemillError):
    """A refresh stage failed after exhausting its retries."""
