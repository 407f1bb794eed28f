"""Custom exceptions raised by panelcast jobs."""


class PanelcastError(Exception):
    """Base class for all panelcast errors."""


class InputError(PanelcastError):
    """The input is invalid or insufficient, e.g. no monthly file, too little history, or a bad row in strict mode."""


class ValidationError(PanelcastError):
    """An output table failed a validation rule."""


class CorruptOutputError(PanelcastError):
    """The output of a previous run has missing files or was modified after it was written."""


class MissingOutputError(PanelcastError):
    """A job requires an output that no previous run has finished writing."""
