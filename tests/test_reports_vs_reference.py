"""Every report with a reference statement equals it, at two scales and on the dirty copy."""

import pytest

from estatelake.plans import layers, reports
from estatelake.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

JOBS = {name: getattr(reports, name) for name in available() if hasattr(reports, name)}
JOBS.update({
    "quarantine_rejected_deals": layers.quarantine_deals,
    "ingest_bronze_all": layers.ingest_bronze_all,
    "publish_silver": layers.publish_silver_from_raw,
    "publish_gold": layers.publish_gold_from_raw,
    "refresh_all_layers": layers.refresh_all_layers,
})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_reference(spark, scale, name):
    source = data_dir(scale)
    result = JOBS[name](spark, source)
    assert_same_rows(result, duck(source), reference_sql(name))


def test_every_reference_statement_has_a_job():
    missing = [n for n in available() if n not in JOBS]
    assert not missing
