"""Intermediate tables in the cluster's shared folder."""

from tillroll.sources.storage import stored

__all__ = ["stored"]
