import os

import pytest

from stitchcast.llm.tokens import ByteBpe


@pytest.fixture(scope="session")
def bpe():
    return ByteBpe()


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.001")
