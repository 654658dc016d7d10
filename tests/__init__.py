"""Test suite for the catchment library."""

import pytest

pytest.register_assert_rewrite("tests.support")
