"""User-facing errors, reported without a stack trace."""


class TonemillError(Exception):
    """A job cannot continue with the given input or configuration."""


class ModelNotFoundError(TonemillError):
    """No model is stored under the given name or path."""


class TrainingDataError(TonemillError):
    """There are too few labelled reviews to split, rebalance or fit."""


class DeliveryError(TonemillError):
    """Messages could not be delivered to a topic."""
