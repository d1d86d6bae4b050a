"""Exceptions raised by jobs. Authorization failures raise the built-in ``PermissionError``."""


class EpiloomError(Exception):
    """Base class for all epiloom exceptions."""


class SourceError(EpiloomError):
    """A source is missing, unreadable or lacks required columns."""


class LoadError(EpiloomError):
    """A write failed, leaving the table unchanged."""


class BackupError(EpiloomError):
    """A backup does not contain the expected rows."""


class KeyUseError(EpiloomError):
    """An attempt was made to use a retired key, or to retire a key that rows are still encrypted with."""
