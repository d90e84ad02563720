"""Log of the runs that wrote to a store, persisted as marker files alongside its data."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from squadledger.runtime.filesystem import FileSystem, base_name

_TIME_FORMAT = "%Y%m%dT%H%M%S%fZ"


def run_name(run_type: str, timestamp: datetime) -> str:
    """Build a run name from its type and timestamp. Names of one type sort chronologically."""
    return f"{run_type}-{timestamp.astimezone(UTC).strftime(_TIME_FORMAT)}"


def run_time(run: str) -> datetime:
    """Parse the UTC timestamp from a name built by :func:`run_name`."""
    return datetime.strptime(run.rpartition("-")[2], _TIME_FORMAT).replace(tzinfo=UTC)


class RunLog:
    """Tracks runs with one ``<run>.<state>`` marker file per state reached."""

    def __init__(self, fs: FileSystem, folder: str):
        self._files = fs
        self.folder = folder

    def mark(self, run: str, state: str, details: dict[str, Any] | None = None) -> None:
        """Record that a run has reached a state."""
        self._files.write_text(
            f"{self.folder}/{run}.{state}", json.dumps(details or {})
        )

    def has(self, run: str, state: str) -> bool:
        """Return whether a run has reached a state."""
        return self._files.exists(f"{self.folder}/{run}.{state}")

    def details(self, run: str, state: str) -> dict[str, Any]:
        """Return a marker's details, or an empty dict if the run was killed while writing it."""
        return json.loads(self._files.read_text(f"{self.folder}/{run}.{state}") or "{}")

    def runs(self, state: str, run_type: str = "*") -> set[str]:
        """Return the names of the runs that have reached a state."""
        markers = self._files.find(self.folder, f"{run_type}-*.{state}")
        return {base_name(marker).removesuffix(f".{state}") for marker in markers}

    def stopped_run(self, run_type: str) -> str | None:
        """Return the latest run of this type if it has not succeeded, otherwise None."""
        latest = max(
            self.runs("started", run_type),
            key=lambda run: (run_time(run), run),
            default=None,
        )
        return latest if latest and not self.has(latest, "succeeded") else None

    def outcomes(self) -> dict[str, str]:
        """Map each run to ``succeeded``, ``failed`` or ``unfinished`` (killed or still running)."""
        outcomes = dict.fromkeys(sorted(self.runs("started")), "unfinished")
        for state in ("failed", "succeeded"):
            outcomes.update(dict.fromkeys(self.runs(state), state))
        return outcomes

    @contextmanager
    def running(self, run: str, **details: Any) -> Iterator[dict[str, Any]]:
        """Log a run's start with ``details``, then its outcome.

        Yields a summary dict that is saved if the run succeeds.
        """
        summary: dict[str, Any] = {}
        self.mark(run, "started", details)
        try:
            yield summary
        except BaseException as error:
            self.mark(run, "failed", {"error": f"{type(error).__name__}: {error}"})
            raise
        self.mark(run, "succeeded", summary)
