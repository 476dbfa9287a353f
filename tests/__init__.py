"""Test suite. Registers helper modules for pytest assertion rewriting to get detailed failure messages."""

import pytest

pytest.register_assert_rewrite("tests.support", "tests.job_statements")
