"""Load-test processing and analytics for a mail service with a high and a low priority lane."""

__version__ = "0.1.0"
