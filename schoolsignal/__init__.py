"""School connectivity analytics on PySpark.

Builds reporting tables on speed, uptime, adoption and testing consistency from speed tests,
connectivity checks, device registrations and provider feeds.
"""

from schoolsignal.session import build_session, configure
from schoolsignal.settings import Settings

__all__ = ["Settings", "build_session", "configure"]
