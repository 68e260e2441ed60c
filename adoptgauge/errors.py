"""Exceptions for job failures that an operator can act on."""


class AdoptgaugeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InvalidSettingError(AdoptgaugeError, ValueError):
    """A date, parameter or Spark setting is invalid."""


class MissingInputError(AdoptgaugeError):
    """A job's required rows, date partitions or model are missing."""


class DeliveryError(AdoptgaugeError):
    """Files from an upstream source or external system are missing or not in the expected format."""


class ConvergenceError(AdoptgaugeError):
    """Clustering did not converge within the iteration limit, so the model must not be saved."""
