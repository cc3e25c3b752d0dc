"""Validate snapshots before they replace a live table, and report job outcomes."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from backissue.operators.keyed import key_violations
from backissue.sources.table import Part, Table

log = logging.getLogger(__name__)

PUBLISHED = "published"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Report:
    """The result of a job. The target table is unchanged unless the outcome is ``published``."""

    stage: str
    outcome: str
    counts: Mapping[str, int] = field(default_factory=dict)
    reason: str | None = None

    @property
    def published(self) -> bool:
        return self.outcome == PUBLISHED


def log_report(stage: str, failure_reason: str | None = None, **counts: int) -> Report:
    """Log and return a job report, marked as failed if ``failure_reason`` is given."""
    if failure_reason:
        log.warning("%s: not published, because %s %s", stage, failure_reason, counts)
        return Report(stage, FAILED, counts, failure_reason)
    log.info("%s: published %s", stage, counts)
    return Report(stage, PUBLISHED, counts)


def publish_if_valid(table: Table, staged: Part, **labels) -> str | None:
    """Publish a staged snapshot if it is valid; otherwise discard it and return the reason.

    An empty extract is treated as a source failure, not as a deletion of all rows.
    """
    if not staged.n_rows:
        failure_reason = "the extract is empty or malformed"
    elif (
        table.key and not key_violations(table.read_parts(staged), table.key).isEmpty()
    ):
        failure_reason = "the extract has a null or repeated key"
    else:
        table.publish(staged, **labels)
        return None
    table.discard(staged)
    return failure_reason
