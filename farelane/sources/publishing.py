"""Write-audit-publish: replace a folder only after its new content is written and validated."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from farelane.sources.folders import STAGING_PREFIX, Folder, WorkFolder

log = logging.getLogger(__name__)

RETIRED_SUBFOLDER = "_retired"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[WorkFolder]:
    """Yield a sibling staging folder that replaces ``path`` if the block exits without an error.

    Readers see the previous content until the swap, and a failure leaves it in place. On success,
    the previous content is moved to ``_retired`` rather than deleted.
    """
    target = Folder(spark, path)
    staging = WorkFolder(spark, target.uri.rpartition("/")[0], STAGING_PREFIX)
    staging.create()
    try:
        yield staging
    except BaseException:
        staging.remove()
        raise
    staging.mark_finished()
    backup = retire_folder(target)
    try:
        staging.move("", target.path)
    except BaseException:
        if backup:
            backup.move("", target.path)
        raise


def retire_folder(folder: Folder) -> Folder | None:
    """Move a folder, if it exists, to a sibling ``_retired`` folder. Cleanup is up to its owner."""
    if not folder.exists():
        return None
    parent, _, name = folder.uri.rpartition("/")
    Folder(folder.spark, f"{parent}/{RETIRED_SUBFOLDER}").create()
    backup_path = f"{parent}/{RETIRED_SUBFOLDER}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder.move("", backup_path)
    log.info("retired the earlier %s to %s", folder.path, backup_path)
    return Folder(folder.spark, backup_path)
