"""Test data, comparison helpers, and Python reference versions of jobs not expressible in SQL."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
