"""Tests for the firstlight library."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
