"""Business rule constants for all metrics. Operators use them as default arguments."""

from datetime import datetime, timezone

# The categories that the market analyses cover.
SCOPE_CATEGORIES = ("it-jobs", "hr-jobs", "legal-jobs", "consultancy-jobs")

# Each extraction run requests up to MAX_PAGES pages of PAGE_SIZE postings per category and saves
# each page to a file whose name starts with FILE_PREFIX.
PAGE_SIZE = 50
MAX_PAGES = 5
FILE_PREFIX = "board"

# The provider truncates descriptions to this many characters.
MAX_DESCRIPTION_LENGTH = 500

# Spain's statutory minimum wage in euros per year, for 2026 and 2025. Salaries have no stated pay
# period, so values below the floor are assumed to be hourly, daily or monthly pay.
WAGE_FLOOR = 17094
PREVIOUS_WAGE_FLOOR = 16576

# Salaries outside these thresholds warrant manual review.
LOW_SALARY_THRESHOLD = 12000
HIGH_SALARY_THRESHOLD = 150000

# The fallback location for postings with no specific place, and the two largest job markets.
COUNTRY = "España"
MAIN_CITIES = ("Madrid", "Barcelona")

# A location with an unusually high posting count for its size.
MONITORED_LOCATION = "Santa Cruz de Tenerife"

# The market report's as-of timestamp for posting age, the age thresholds it reports, and the
# staleness threshold. A day is 24 hours.
REPORTING_TIME = datetime(2026, 7, 6, 15, 20, 32, tzinfo=timezone.utc)
AGE_THRESHOLD_DAYS = (30, 90, 365)
STALE_DAYS = 90

# Lowercase title phrases that identify the provider's test records.
TEST_TITLE_PHRASES = ("contract dummy job", "job for testing")

# Detects French in a lowercased title by the gender markers f/h and h/f or a common phrase.
FRENCH_TITLE_PATTERN = (
    r"(?<!\w)(?:f/h|h/f)(?!\w)|en stage|chargé|responsable de secteur"
)
