"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from songsift.workspace import working_copy as saved

__all__ = ["saved"]
