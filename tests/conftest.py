import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from reelcast.session import build_session
    return build_session("local[4]", shuffle_partitions=4,
                         extra={"spark.ui.showConsoleProgress": "false"})


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
