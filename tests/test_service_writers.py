"""Requests to key-value servers and search indexes, with canned answers and no server."""

from __future__ import annotations

import io

import pytest
from marketbars.sinks.search import check_answer

ENTRY = {"hash": "bars:V:S", "field": "60", "value": "1,2", "version": "0007"}


def test_only_version_conflicts_are_accepted():
    check_answer({"errors": True, "items": [{"index": {"status": 409}}, {"index": {"status": 201}}]})
    with pytest.raises(RuntimeError):
        check_answer({"errors": True, "items": [{"index": {"status": 409}}, {"index": {"status": 400}}]})
