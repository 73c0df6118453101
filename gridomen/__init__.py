"""Early warning of substation outages from electricity meter event logs, built on Spark."""

from gridomen.errors import InputError, SettingsError
from gridomen.settings import Inputs, Settings

__all__ = ["InputError", "Inputs", "Settings", "SettingsError"]
