from __future__ import annotations

import io
import os
import pickle
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer


class LibraryBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith("martwright"), f"A task refers to {module}.{name}"
        # Stub these out: only an executor can unpickle a broadcast variable, or unpickle a class
        # without overwriting the original's methods.
        if name in ("_from_id", "_class_setstate"):
            return lambda *args: None
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_bring_their_own_code(monkeypatch):
    """Fail if a serialized task would require martwright to be installed on the executors."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer, task):
        LibraryBlockingUnpickler(
            io.BytesIO(pickled := original_dumps(serializer, task))
        ).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    """Return the sample texts, keyed and sorted by document ID."""
    docs = pq.read_table(f"{sample_folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
