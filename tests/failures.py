"""Fault injection that fails a job immediately before or after a batch is committed."""

from contextlib import contextmanager
from posixpath import dirname
from unittest import mock

import pytest

from trialmetry.sources import batch_tables, folders


@contextmanager
def stop_at_commit(folder_suffix: str, committed: bool = False):
    """Inject and expect a failure on commit under a directory ending in ``folder_suffix``."""

    def mock_mark_complete(spark, attempt_dir):
        should_fail = dirname(attempt_dir).endswith(folder_suffix)
        if committed or not should_fail:
            folders.mark_complete(spark, attempt_dir)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(batch_tables, "mark_complete", mock_mark_complete):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
