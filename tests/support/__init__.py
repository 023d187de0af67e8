"""Test table builders, comparison helpers and brute-force reference models."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
