"""Command-line interface. Commands print their result as JSON, or exit with status 1 on failure."""

import json
import logging
from collections.abc import Sequence

from squadledger.cli import inspection, loading, streams, upkeep
from squadledger.cli.arguments import build_parser
from squadledger.runtime.scratch import application_scratch
from squadledger.runtime.session import build_session

logger = logging.getLogger("squadledger")

COMMANDS = (
    *loading.COMMANDS,
    *inspection.COMMANDS,
    *upkeep.COMMANDS,
    *streams.COMMANDS,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser(COMMANDS).parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        with application_scratch(spark):
            result = command(spark, **options)
    except Exception:
        logger.exception("%s failed", command.__name__)
        return 1
    print(json.dumps(result, default=str, ensure_ascii=False, indent=2))
    return 0
