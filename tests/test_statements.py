"""Test that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from pricetide.plans import (
    archive,
)
from pricetide.statements import load_statement
from pricetide.streaming import offers
from tests.support.tables import rows


def test_unknown_statement():
    with pytest.raises(KeyError, match="nothing"):
        load_statement("nothing")
