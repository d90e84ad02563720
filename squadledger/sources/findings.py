"""Write findings to a table and log only a summary, since their number is unbounded."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from squadledger.sources.store import overwrite

logger = logging.getLogger(__name__)


def write_findings(findings: DataFrame, location: str, description: str) -> DataFrame:
    """Write all findings to ``location``, log their count if non-zero, and read them back."""
    observation = Observation()
    stored = overwrite(
        findings.observe(observation, F.count("*").alias("rows")), location
    )
    if count := observation.get["rows"]:
        logger.warning("%d %s are listed at %s", count, description, location)
    return stored
