"""Business rules for computing the indicators."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from sidewatch.functions import dates, grading


@dataclass(frozen=True)
class Rules:
    """A set of business rules. Derive variants with ``dataclasses.replace``.

    Attributes:
        read_date: Parses a report date string, returning null if it is invalid.
        in_hospital: Returns whether a report's outcome is a hospitalization.
        running_means: If true, the mean is the score sum divided by the report count, so null
            scores count as 0, and output tables include the sum and count. If false, the mean
            ignores null scores and is null when all scores are null.
        severe_labels: The severity values that count as severe.
    """

    read_date: Callable[[Column | str], Column]
    in_hospital: Callable[[], Column]
    running_means: bool
    severe_labels: tuple[str, ...] = grading.SEVERE_LABELS

    def is_severe(self) -> Column:
        """Return whether a report's severity is in ``severe_labels``."""
        return grading.is_severe(self.severe_labels)


BATCH = Rules(dates.lenient_date, grading.in_hospital, running_means=False)
LIVE = Rules(dates.strict_date, grading.in_hospital_any_case, running_means=True)

# For bootstrapping a stream from the archive: batch parsing rules with the live job's running means.
HANDOVER = replace(BATCH, running_means=True)
