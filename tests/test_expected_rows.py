"""Every query against rows worked out by hand for the small made-up case.

``expected_rows.txt`` holds them by query: column names, then rows. What happens in the case is told
in ``test_golden.py`` and ``small_case.py``.
"""

import pathlib

import pytest

from lendlake import jobs, reports, stages
from rendered import rendered
from small_case import write
from test_golden import D4

CASES = dict(part.strip().split("\n", 1) for part in (pathlib.Path(__file__).parent / "expected_rows.txt").read_text().split("## ")[1:])


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    source, warehouse = (str(tmp_path_factory.mktemp(n)) for n in ("case", "case-wh"))
    write(spark, source)
    return source, warehouse


@pytest.mark.parametrize("name", CASES)
def test_rows(spark, folders, name):
    query = next(getattr(m, name) for m in (jobs, stages, reports) if hasattr(m, name))
    columns = CASES[name].split("\n")[0].split(" | ")
    assert rendered(query(spark, folders[0], run_date=D4, warehouse=folders[1]).select(*columns)) == CASES[name]
