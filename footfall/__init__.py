"""Clickstream analytics on Apache Spark: windows, sessions, bot blocking and leaderboards."""

from footfall.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
