import pytest

from ledgerflow.plans import reference_sql, warehouse_jobs
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_paged_scan_matches_reference_sql(spark, sf):
    from tests.conftest import data_dir
    tables = data_dir(sf)
    assert_same(warehouse_jobs.paged_source_scan(spark, tables), tables,
                reference_sql("paged_source_scan"), json_text=("record",))
