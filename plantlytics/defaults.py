"""Default job parameters shared across domains.

Jobs never read the system clock: the reporting timestamp is always a parameter, so reruns and
task retries are deterministic. Scheduled runs pass their own ``as_of``.
"""

from datetime import datetime

AS_OF = datetime(2026, 12, 15, 12, 0)
YEAR = AS_OF.year
BASE_URL = "https://erp.example/ui"
