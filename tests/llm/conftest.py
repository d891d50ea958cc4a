import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Assert that pickled tasks reference no `playlake` modules outside `playlake.llm`.

    Local workers can import the library from the working directory, which would mask code not shipped with the task.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, value):
        pickled = original_dumps(serializer, value)
        assert not re.findall(rb"playlake\.(?!llm)[a-z_.]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
