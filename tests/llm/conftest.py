"""Check in every LLM test that pickled tasks do not require crewlens installed on executors."""

import io
from types import FunctionType, ModuleType

import pytest
from pyspark import cloudpickle


class SelfContainedPickler(cloudpickle.Pickler):
    def persistent_id(self, value):
        if isinstance(value, FunctionType | ModuleType | type):
            module_name = (
                value.__name__
                if isinstance(value, ModuleType)
                else value.__module__ or ""
            )
            is_available_on_executors = module_name.startswith(
                "crewlens.llm"
            ) or not module_name.startswith("crewlens")
            is_closure = "<locals>" in getattr(value, "__qualname__", "")
            assert (
                is_available_on_executors or is_closure
            ), f"a task would have to import {module_name}"


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    def dumps(task, protocol=None):
        buffer = io.BytesIO()
        SelfContainedPickler(buffer, protocol).dump(task)
        return buffer.getvalue()

    monkeypatch.setattr(cloudpickle, "dumps", dumps)
