"""Shared Spark session for the tests.

The session names its own checkpoint folder (a fresh pytest temporary
folder), as a cluster session would name a shared one.
"""

from __future__ import annotations

import pytest

from homefield.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(ckpt)})
    yield session
    session.stop()
