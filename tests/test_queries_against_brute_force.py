"""Test that queries parsing pages or dump files match the pure Python reference implementations."""

import pytest
from tests import brute_force as plain
from tests.expected_results import records_with_redirects


def test_input_tables_include_titles_reachable_only_via_redirect(data_dir):
    assert len(records_with_redirects(data_dir)) > len(plain.scrape_records(data_dir))
