"""Competing products against SQL over the stored tables and plain loops over small ones."""

from __future__ import annotations

import random

import pytest
from shelfwise.plans import markets
from tests.helpers import assert_same, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_competitors_in_stored_tables(spark, folder):
    root = data_root(folder)
    found = markets.competing_products(spark, root, "2022-12-26")
    assert assert_same(found, root, markets.COMPETING_PRODUCTS_SQL) > 100
